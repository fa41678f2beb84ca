-- Periods in which a service had no allocation up: from the latest end so far to the next start.
WITH every AS (
  SELECT job, status, created_ms, modified_ms FROM allocs
  UNION ALL
  SELECT job, status, created_ms, modified_ms FROM alloc_history h WHERE NOT EXISTS (SELECT 1 FROM allocs a WHERE a.alloc_id = h.alloc_id)
),
ups AS (
  SELECT job, created_ms AS up, CASE WHEN status = 'running' THEN 9223372036854775807 ELSE modified_ms END AS down
  FROM every WHERE status IN ('running', 'complete', 'failed', 'lost') AND job IN (SELECT job FROM jobs WHERE kind = 'service')
),
runs AS (
  SELECT job, max(down) OVER (PARTITION BY job ORDER BY up, down ROWS UNBOUNDED PRECEDING) AS down_from_ms,
         lead(up) OVER (PARTITION BY job ORDER BY up, down) AS up_again_ms
  FROM ups WHERE down > up
)
SELECT job, down_from_ms, up_again_ms FROM runs
WHERE down_from_ms < 9223372036854775807 AND (up_again_ms IS NULL OR up_again_ms > down_from_ms)
