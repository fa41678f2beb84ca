-- Lines joined into events: a line that starts with a space or tab continues the event before it.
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
