-- Bursts of each allocation stream separated by more than five quiet minutes.
WITH timed AS (
  SELECT alloc_id, task, stream, line_no, ts_ms,
         lag(ts_ms) OVER (PARTITION BY alloc_id, task, stream ORDER BY line_no) AS prev_ts
  FROM task_logs WHERE ts_ms IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR ts_ms - prev_ts > 300000 THEN 1 ELSE 0 END AS is_start FROM timed
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY alloc_id, task, stream ORDER BY line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged
)
SELECT alloc_id, task, stream, CAST(session_no AS INTEGER) AS session_no, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, count(*) AS lines, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms
FROM numbered GROUP BY 1, 2, 3, 4
