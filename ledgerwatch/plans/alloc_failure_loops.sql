-- The largest group of failures of a job on a node that all lie within a day of each other.
WITH every AS (
  SELECT job, node_id, status, modified_ms FROM allocs
  UNION ALL
  SELECT job, node_id, status, modified_ms FROM alloc_history h WHERE NOT EXISTS (SELECT 1 FROM allocs a WHERE a.alloc_id = h.alloc_id)
),
failed AS (SELECT job, node_id, modified_ms FROM every WHERE status IN ('failed', 'lost') AND node_id IS NOT NULL),
runs AS (
  SELECT job, node_id, modified_ms AS last_ms, count(*) OVER w AS failures, min(modified_ms) OVER w AS first_ms
  FROM failed WINDOW w AS (PARTITION BY job, node_id ORDER BY modified_ms RANGE BETWEEN 86400000 PRECEDING AND CURRENT ROW)
),
largest AS (
  SELECT * FROM runs WHERE failures >= 2
  QUALIFY row_number() OVER (PARTITION BY job, node_id ORDER BY failures DESC, last_ms) = 1
)
SELECT l.job, l.node_id, n.host, l.failures, l.first_ms, l.last_ms, count(*) OVER (PARTITION BY l.node_id) AS node_jobs
FROM largest l LEFT JOIN nodes n ON n.node_id = l.node_id
