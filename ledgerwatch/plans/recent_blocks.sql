-- Ledger rows newer than their chain's newest row minus seven days (strict).
SELECT s.chain, s.block_number, s.ts_ms
FROM scan_state s
JOIN (SELECT chain, max(ts_ms) AS newest FROM scan_state GROUP BY chain) n ON n.chain = s.chain
WHERE s.ts_ms > n.newest - 604800000
