-- Lowest gap start per ledger chain (NULL when it has none).
WITH newest AS (SELECT chain, max(ts_ms) AS newest FROM scan_state GROUP BY chain),
recent AS (
  SELECT s.chain, s.block_number FROM scan_state s JOIN newest n ON n.chain = s.chain
  WHERE s.ts_ms > n.newest - 604800000 AND s.block_number IS NOT NULL
),
starts AS (
  SELECT r.chain, r.block_number + 1 AS gap_block FROM recent r
  WHERE NOT EXISTS (SELECT 1 FROM scan_state s WHERE s.chain = r.chain AND s.block_number = r.block_number + 1)
)
SELECT c.chain, (SELECT min(gap_block) FROM starts g WHERE g.chain = c.chain) AS gap_block
FROM (SELECT DISTINCT chain FROM scan_state) c
