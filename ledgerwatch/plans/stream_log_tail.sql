-- Last 50 lines of the stdout and stderr streams of every running allocation, with its host.
WITH running AS (SELECT alloc_id, task, node_id FROM allocs WHERE status = 'running'),
ranked AS (
  SELECT l.alloc_id, l.task, l.stream, l.line_no, l.line, r.node_id,
         row_number() OVER (PARTITION BY l.alloc_id, l.task, l.stream ORDER BY l.line_no DESC) AS rn
  FROM task_logs l JOIN running r ON r.alloc_id = l.alloc_id AND r.task = l.task
  WHERE l.stream IN ('stdout', 'stderr')
)
SELECT k.alloc_id, k.task, k.stream, n.host, k.line_no, k.line
FROM ranked k LEFT JOIN nodes n ON n.node_id = k.node_id
WHERE k.rn <= 50
