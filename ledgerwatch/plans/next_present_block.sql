-- Smallest stored block above each chain's first recent gap.
WITH newest AS (SELECT chain, max(ts_ms) AS newest FROM scan_state GROUP BY chain),
recent AS (
  SELECT s.chain, s.block_number FROM scan_state s JOIN newest n ON n.chain = s.chain
  WHERE s.ts_ms > n.newest - 604800000 AND s.block_number IS NOT NULL
),
firsts AS (
  SELECT r.chain, min(r.block_number + 1) AS gap_block FROM recent r
  WHERE NOT EXISTS (SELECT 1 FROM scan_state s WHERE s.chain = r.chain AND s.block_number = r.block_number + 1)
  GROUP BY r.chain
)
SELECT f.chain, f.gap_block,
       (SELECT min(s.block_number) FROM scan_state s WHERE s.chain = f.chain AND s.block_number > f.gap_block) AS next_block
FROM firsts f
