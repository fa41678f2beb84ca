-- Failure log against failure table and ledger, per failed block.
WITH logged AS (SELECT chain, block_number, count(*) AS n FROM scan_log WHERE type IN (2, 5, 14, 25) GROUP BY 1, 2),
tabled AS (SELECT chain, block_number, count(*) AS n FROM scan_failures GROUP BY 1, 2),
keys AS (SELECT chain, block_number FROM logged UNION SELECT chain, block_number FROM tabled)
SELECT k.chain, k.block_number, coalesce(l.n, 0) AS log_failures, coalesce(t.n, 0) AS failure_rows,
       EXISTS (SELECT 1 FROM scan_state s WHERE s.chain = k.chain AND s.block_number = k.block_number) AS stored,
       CASE WHEN l.n IS NOT NULL AND t.n IS NOT NULL THEN 'both' WHEN l.n IS NOT NULL THEN 'log_only' ELSE 'table_only' END AS source
FROM keys k
LEFT JOIN logged l ON l.chain = k.chain AND l.block_number = k.block_number
LEFT JOIN tabled t ON t.chain = k.chain AND t.block_number = k.block_number
