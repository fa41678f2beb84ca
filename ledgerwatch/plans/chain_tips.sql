-- Highest block and newest storage time per ledger chain, taken independently.
SELECT chain, max(block_number) AS tip, max(ts_ms) AS newest_ts_ms
FROM scan_state
GROUP BY chain
