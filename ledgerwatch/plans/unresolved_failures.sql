-- Failed blocks never stored, with the last failure time and reason.
SELECT f.chain, f.block_number, count(*) AS failures, max(f.ts_ms) AS last_failure_ms,
       arg_max({'r': f.reason}, (f.ts_ms, f.reason IS NOT NULL, f.reason)).r AS last_reason
FROM scan_failures f
WHERE NOT EXISTS (SELECT 1 FROM scan_state s WHERE s.chain = f.chain AND s.block_number = f.block_number)
GROUP BY f.chain, f.block_number
