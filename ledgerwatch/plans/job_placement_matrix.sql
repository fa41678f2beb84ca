-- Running allocations per job and host; unknown nodes under a NULL host.
SELECT a.job, n.host, count(*) AS allocs
FROM allocs a LEFT JOIN nodes n ON n.node_id = a.node_id
WHERE a.status = 'running'
GROUP BY a.job, n.host
