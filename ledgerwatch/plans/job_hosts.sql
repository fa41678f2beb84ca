-- Hosts of the default job's running allocations on known nodes, one row per allocation.
SELECT a.job, n.host FROM allocs a JOIN nodes n ON n.node_id = a.node_id
WHERE a.job = 'edge-api' AND a.status = 'running'
ORDER BY n.host
