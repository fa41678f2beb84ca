-- Failure events newer than the ledger's newest row minus seven days.
SELECT l.chain, l.block_number, l.type, l.ts_ms, l.message
FROM scan_log l
JOIN (SELECT chain, max(ts_ms) AS newest FROM scan_state GROUP BY chain) n ON n.chain = l.chain
WHERE l.type IN (2, 5, 14, 25) AND l.ts_ms > n.newest - 604800000
