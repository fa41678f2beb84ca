-- Listed chains whose newest row lags the ledger's newest row by more than an hour, or with none.
WITH per_chain AS (SELECT chain, max(ts_ms) AS newest_ts_ms FROM scan_state GROUP BY chain)
SELECT c.chain, p.newest_ts_ms, (SELECT max(ts_ms) FROM scan_state) - p.newest_ts_ms AS lag_ms,
       p.newest_ts_ms IS NULL OR (SELECT max(ts_ms) FROM scan_state) - p.newest_ts_ms > 3600000 AS stalled
FROM chains c LEFT JOIN per_chain p ON p.chain = c.chain
