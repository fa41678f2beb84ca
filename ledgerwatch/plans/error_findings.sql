-- The ERROR findings of the health report.
WITH stored AS (SELECT chain, block_number, ts_ms FROM scan_state WHERE block_number IS NOT NULL),
per_chain AS (SELECT chain, max(ts_ms) AS newest, max(block_number) AS tip FROM stored GROUP BY chain),
recent AS (
  SELECT s.chain, s.block_number FROM stored s JOIN per_chain p ON p.chain = s.chain
  WHERE s.ts_ms > p.newest - 604800000
),
firsts AS (
  SELECT r.chain, min(r.block_number + 1) AS gap_block FROM recent r
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.chain = r.chain AND s.block_number = r.block_number + 1)
  GROUP BY r.chain
),
gaps AS (
  SELECT c.chain, f.gap_block, p.tip,
         CASE WHEN p.tip IS NULL THEN 'NO_DATA'
              WHEN f.gap_block IS NOT NULL AND p.tip - f.gap_block > 1000 THEN 'ERROR'
              ELSE 'INFO' END AS level
  FROM chains c LEFT JOIN per_chain p ON p.chain = c.chain LEFT JOIN firsts f ON f.chain = c.chain
),
dups AS (
  SELECT s.chain, s.block_number, count(*) AS copies
  FROM scan_state s
  JOIN (SELECT chain, min(block_number) AS floor FROM scan_log GROUP BY chain) f ON f.chain = s.chain
  WHERE s.block_number IS NOT NULL AND s.block_number > f.floor
  GROUP BY s.chain, s.block_number HAVING count(*) >= 2
),
fails AS (SELECT chain, block_number, type FROM scan_log WHERE type IN (2, 5, 14, 25)),
progress AS (
  SELECT c.chain,
         count(t.block_number) FILTER (WHERE t.state IN (1, 2, 3, 4)) AS processed,
         count(t.block_number) FILTER (WHERE t.state = 0) AS remaining
  FROM chains c LEFT JOIN nft_tokens t ON t.chain = c.chain GROUP BY c.chain
),
run AS (SELECT make_timestamp((SELECT max(ts_ms) FROM scan_state) * 1000) AS checked_at),
findings AS (
  SELECT (SELECT checked_at FROM run) AS checked_at, 'gaps' AS check_name, chain, level,
         CASE WHEN level = 'ERROR' THEN gap_block END AS block_number,
         CASE WHEN level = 'NO_DATA' THEN 'no ledger rows'
              WHEN level = 'ERROR' THEN printf('first missing block %d is %d blocks below tip %d', gap_block, tip - gap_block, tip)
              WHEN gap_block IS NULL THEN printf('tip %d, no recent rows', tip)
              ELSE printf('tip %d, next block %d', tip, gap_block) END AS message
  FROM gaps
  UNION ALL
  SELECT (SELECT checked_at FROM run), 'duplicates', chain, 'ERROR', block_number,
         printf('block %d stored %d times', block_number, copies) FROM dups
  UNION ALL
  SELECT (SELECT checked_at FROM run), 'failures', chain, 'ERROR', block_number,
         printf('block %s failed with type %d', coalesce(CAST(block_number AS VARCHAR), '?'), type) FROM fails
  UNION ALL
  SELECT (SELECT checked_at FROM run), 'progress', chain, 'INFO', NULL,
         printf('processed %d, remaining %d', processed, remaining) FROM progress
)
SELECT checked_at, check_name, chain, level, block_number, message FROM findings WHERE level = 'ERROR'
