-- One dashboard row per listed chain: gap status, duplicates, failures and NFT progress.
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
dups AS (
  SELECT s.chain, s.block_number
  FROM scan_state s
  JOIN (SELECT chain, min(block_number) AS floor FROM scan_log GROUP BY chain) f ON f.chain = s.chain
  WHERE s.block_number IS NOT NULL AND s.block_number > f.floor
  GROUP BY s.chain, s.block_number HAVING count(*) >= 2
)
SELECT c.chain, p.tip, f.gap_block,
       CASE WHEN p.tip IS NULL THEN 'NO_DATA'
            WHEN f.gap_block IS NOT NULL AND p.tip - f.gap_block > 1000 THEN 'ERROR'
            ELSE 'INFO' END AS level,
       (SELECT count(*) FROM dups d WHERE d.chain = c.chain) AS duplicate_blocks,
       (SELECT count(*) FROM scan_log l WHERE l.chain = c.chain AND l.type IN (2, 5, 14, 25)) AS failure_events,
       (SELECT count(t.block_number) FROM nft_tokens t WHERE t.chain = c.chain AND t.state IN (1, 2, 3, 4)) AS processed,
       (SELECT count(t.block_number) FROM nft_tokens t WHERE t.chain = c.chain AND t.state = 0) AS remaining
FROM chains c LEFT JOIN per_chain p ON p.chain = c.chain LEFT JOIN firsts f ON f.chain = c.chain
