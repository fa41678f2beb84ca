-- Duplicates below the highest failed block: OK with any failure row for the block, else ERROR.
WITH dups AS (
  SELECT s.chain, s.block_number
  FROM scan_state s
  JOIN (SELECT chain, max(block_number) AS ceiling FROM scan_failures GROUP BY chain) f ON f.chain = s.chain
  WHERE s.block_number IS NOT NULL AND s.block_number < f.ceiling
  GROUP BY s.chain, s.block_number
  HAVING count(*) >= 2
)
SELECT d.chain, d.block_number,
       CASE WHEN EXISTS (SELECT 1 FROM scan_failures x WHERE x.chain = d.chain AND x.block_number = d.block_number)
            THEN 'OK' ELSE 'ERROR' END AS level
FROM dups d
