-- Duplicates below the highest failed block need one failure row per extra copy.
WITH dups AS (
  SELECT s.chain, s.block_number, count(*) AS copies
  FROM scan_state s
  JOIN (SELECT chain, max(block_number) AS ceiling FROM scan_failures GROUP BY chain) f ON f.chain = s.chain
  WHERE s.block_number IS NOT NULL AND s.block_number < f.ceiling
  GROUP BY s.chain, s.block_number
  HAVING count(*) >= 2
),
fails AS (SELECT chain, block_number, count(*) AS failures FROM scan_failures GROUP BY chain, block_number)
SELECT d.chain, d.block_number, d.copies, coalesce(f.failures, 0) AS failures,
       CASE WHEN coalesce(f.failures, 0) < d.copies - 1 THEN 'ERROR' ELSE 'OK' END AS level
FROM dups d LEFT JOIN fails f ON f.chain = d.chain AND f.block_number = d.block_number
