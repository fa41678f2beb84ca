-- Blocks stored at least twice, strictly below the chain's highest failed block.
SELECT s.chain, s.block_number, count(*) AS copies
FROM scan_state s
JOIN (SELECT chain, max(block_number) AS ceiling FROM scan_failures GROUP BY chain) f ON f.chain = s.chain
WHERE s.block_number IS NOT NULL AND s.block_number < f.ceiling
GROUP BY s.chain, s.block_number
HAVING count(*) >= 2
