-- Blocks stored more than once, with their number of copies (no floor).
SELECT chain, block_number, count(*) AS copies
FROM scan_state
WHERE block_number IS NOT NULL
GROUP BY chain, block_number
HAVING count(*) >= 2
