-- Log lines per job and UTC hour, with stderr lines.
SELECT a.job, make_timestamp((l.ts_ms - l.ts_ms % 3600000) * 1000) AS hour,
       count(*) AS lines, count(*) FILTER (WHERE l.stream = 'stderr') AS stderr_lines
FROM task_logs l LEFT JOIN allocs a ON a.alloc_id = l.alloc_id
WHERE l.ts_ms IS NOT NULL
GROUP BY 1, 2
