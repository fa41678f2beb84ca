-- Every recent gap start with the next stored block above it.
WITH newest AS (SELECT chain, max(ts_ms) AS newest FROM scan_state GROUP BY chain),
recent AS (
  SELECT s.chain, s.block_number FROM scan_state s JOIN newest n ON n.chain = s.chain
  WHERE s.ts_ms > n.newest - 604800000 AND s.block_number IS NOT NULL
),
starts AS (
  SELECT DISTINCT r.chain, r.block_number + 1 AS gap_block FROM recent r
  WHERE NOT EXISTS (SELECT 1 FROM scan_state s WHERE s.chain = r.chain AND s.block_number = r.block_number + 1)
),
planned AS (
  SELECT g.chain, g.gap_block AS backfill_from,
         (SELECT min(s.block_number) FROM scan_state s WHERE s.chain = g.chain AND s.block_number > g.gap_block) AS backfill_to
  FROM starts g
)
SELECT * FROM planned WHERE backfill_to IS NOT NULL
