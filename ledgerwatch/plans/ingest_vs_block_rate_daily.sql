-- Blocks first stored per listed chain and UTC day, against a day's worth at the chain's block time.
WITH first_seen AS (
  SELECT chain, block_number, min(ts_ms) AS first_ts FROM scan_state
  WHERE block_number IS NOT NULL AND ts_ms IS NOT NULL GROUP BY chain, block_number
),
per_day AS (
  SELECT chain, DATE '1970-01-01' + CAST(floor(first_ts / 86400000) AS INTEGER) AS day, count(*) AS new_blocks
  FROM first_seen GROUP BY 1, 2
),
begun AS (SELECT chain, min(day) AS lo FROM per_day GROUP BY chain),
ledger AS (SELECT min(day) AS lo, max(day) AS hi FROM per_day),
grid AS (
  SELECT c.chain, c.block_time_ms, CAST(d.day AS DATE) AS day
  FROM chains c CROSS JOIN ledger l LEFT JOIN begun b ON b.chain = c.chain,
  LATERAL (SELECT unnest(range(coalesce(b.lo, l.lo), l.hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day) d
  WHERE c.block_time_ms > 0
)
SELECT g.chain, g.day, coalesce(p.new_blocks, 0) AS new_blocks,
       86400000.0::DOUBLE / g.block_time_ms AS expected_blocks,
       coalesce(p.new_blocks, 0) / (86400000.0::DOUBLE / g.block_time_ms) AS coverage
FROM grid g LEFT JOIN per_day p ON p.chain = g.chain AND p.day = g.day
