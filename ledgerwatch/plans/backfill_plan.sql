-- For every listed chain whose gap check is ERROR: first gap and the next stored block.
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
errors AS (
  SELECT c.chain, f.gap_block FROM chains c
  JOIN per_chain p ON p.chain = c.chain JOIN firsts f ON f.chain = c.chain
  WHERE p.tip - f.gap_block > 1000
)
SELECT e.chain, e.gap_block AS backfill_from,
       (SELECT min(s.block_number) FROM stored s WHERE s.chain = e.chain AND s.block_number > e.gap_block) AS backfill_to
FROM errors e
