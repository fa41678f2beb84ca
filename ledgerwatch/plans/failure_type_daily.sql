-- Failure events per chain, UTC day and type.
SELECT chain, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day, type,
       count(*) AS events, count(DISTINCT block_number) AS blocks
FROM scan_log WHERE type IN (2, 5, 14, 25)
GROUP BY 1, 2, 3
