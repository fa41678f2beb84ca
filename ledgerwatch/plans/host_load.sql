-- Running allocations and distinct jobs per fleet host, idle hosts included.
WITH placed AS (
  SELECT n.host, a.job FROM allocs a JOIN nodes n ON n.node_id = a.node_id WHERE a.status = 'running'
)
SELECT h.host, count(p.job) AS running_allocs, count(DISTINCT p.job) AS distinct_jobs
FROM (SELECT DISTINCT host FROM nodes) h LEFT JOIN placed p ON p.host = h.host
GROUP BY h.host
