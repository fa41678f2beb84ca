-- Maximal runs of absent blocks between each chain's lowest and highest stored block.
WITH keys AS (SELECT DISTINCT chain, block_number FROM scan_state WHERE block_number IS NOT NULL),
ordered AS (
  SELECT chain, block_number, lead(block_number) OVER (PARTITION BY chain ORDER BY block_number) AS nxt
  FROM keys
)
SELECT chain, block_number + 1 AS gap_from, nxt - 1 AS gap_to, nxt - block_number - 1 AS missing_blocks
FROM ordered
WHERE nxt > block_number + 1
