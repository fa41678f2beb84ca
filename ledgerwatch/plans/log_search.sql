-- Lines of any allocation of the default job matching the default pattern, with host.
SELECT l.alloc_id, l.task, l.stream, l.line_no, n.host, l.line
FROM task_logs l JOIN allocs a ON a.alloc_id = l.alloc_id
LEFT JOIN nodes n ON n.node_id = a.node_id
WHERE a.job = 'edge-api' AND regexp_matches(l.line, 'panic|ERROR')
