-- One row per stored block: first storage time and number of copies.
SELECT chain, block_number, min(ts_ms) AS first_ts_ms, count(*) AS copies
FROM scan_state
WHERE block_number IS NOT NULL
GROUP BY chain, block_number
