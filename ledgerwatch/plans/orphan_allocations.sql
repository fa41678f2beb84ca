-- Running allocations with no node, an unknown node or a node marked down.
SELECT a.alloc_id, a.job, a.node_id,
       CASE WHEN a.node_id IS NULL THEN 'no_node' WHEN n.node_id IS NULL THEN 'unknown_node' ELSE 'down_node' END AS reason
FROM allocs a LEFT JOIN nodes n ON n.node_id = a.node_id
WHERE a.status = 'running' AND (a.node_id IS NULL OR n.node_id IS NULL OR n.status = 'down')
