-- Blocks stored at least twice, strictly above the lowest block of the chain's event log.
SELECT s.chain, s.block_number, count(*) AS copies
FROM scan_state s
JOIN (SELECT chain, min(block_number) AS floor FROM scan_log GROUP BY chain) f ON f.chain = s.chain
WHERE s.block_number IS NOT NULL AND s.block_number > f.floor
GROUP BY s.chain, s.block_number
HAVING count(*) >= 2
