-- Distinct (job, host) of running allocations of jobs matching the default pattern.
SELECT DISTINCT a.job, n.host
FROM allocs a JOIN nodes n ON n.node_id = a.node_id
WHERE a.status = 'running' AND a.job IN (SELECT job FROM jobs WHERE regexp_matches(job, 'api'))
