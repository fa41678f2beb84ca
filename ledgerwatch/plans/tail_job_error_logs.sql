-- Last 50 stderr lines of each running allocation of the default job, with its host.
WITH running AS (SELECT alloc_id, task, node_id FROM allocs WHERE job = 'edge-api' AND status = 'running'),
ranked AS (
  SELECT l.alloc_id, l.task, l.line_no, l.line, r.node_id,
         row_number() OVER (PARTITION BY l.alloc_id, l.task ORDER BY l.line_no DESC) AS rn
  FROM task_logs l JOIN running r ON r.alloc_id = l.alloc_id AND r.task = l.task
  WHERE l.stream = 'stderr'
)
SELECT k.alloc_id, k.task, n.host, k.line_no, k.line
FROM ranked k LEFT JOIN nodes n ON n.node_id = k.node_id
WHERE k.rn <= 50
ORDER BY k.alloc_id, k.line_no
