-- Every block failure with the last error event of its chain's ingester up to that time.
WITH every AS (
  SELECT alloc_id, job FROM allocs
  UNION ALL SELECT alloc_id, job FROM alloc_history h WHERE NOT EXISTS (SELECT 1 FROM allocs a WHERE a.alloc_id = h.alloc_id)
),
events AS (
WITH cleaned AS (
  SELECT alloc_id, task, stream, line_no, ts_ms, regexp_replace(line, '\x1b\[[0-9;]*[A-Za-z]', '', 'g') AS line FROM task_logs
),
marked AS (
  SELECT *, sum(CASE WHEN left(line, 1) IN (' ', chr(9)) THEN 0 ELSE 1 END) OVER (PARTITION BY alloc_id, task, stream ORDER BY line_no) AS event
  FROM cleaned WHERE ltrim(line, ' ' || chr(9)) <> ''
)
SELECT alloc_id, task, stream, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS lines,
       arg_min_null(ts_ms, line_no) AS ts_ms, string_agg(line, chr(10) ORDER BY line_no) AS text
FROM marked GROUP BY alloc_id, task, stream, event
),
errors AS (
  SELECT substr(a.job, 12) AS chain, e.* FROM events e JOIN every a ON a.alloc_id = e.alloc_id
  WHERE starts_with(a.job, 'continuous-') AND e.stream = 'stderr' AND e.ts_ms IS NOT NULL
),
failures AS (SELECT DISTINCT chain, block_number, type, ts_ms FROM scan_log WHERE type IN (2, 5, 14, 25))
SELECT f.chain, f.block_number, f.type, f.ts_ms, e.ts_ms AS error_ms, e.alloc_id, e.task, e.first_line_no, e.text
FROM failures f LEFT JOIN errors e ON e.chain = f.chain AND e.ts_ms <= f.ts_ms
QUALIFY row_number() OVER (PARTITION BY f.chain, f.block_number, f.type, f.ts_ms
                           ORDER BY e.ts_ms DESC NULLS LAST, e.alloc_id DESC, e.task DESC, e.first_line_no DESC) = 1
