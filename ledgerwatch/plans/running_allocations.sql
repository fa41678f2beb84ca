-- Running allocations of the default job.
SELECT job, alloc_id, node_id, task FROM allocs WHERE job = 'edge-api' AND status = 'running'
