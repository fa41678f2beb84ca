-- The gap check over the rows stored before the end of each UTC day, for every listed chain.
WITH timed AS (SELECT chain, block_number, ts_ms FROM scan_state WHERE ts_ms IS NOT NULL),
days AS (
  SELECT unnest(range(CAST(floor(min(ts_ms) / 86400000) AS BIGINT), CAST(floor(max(ts_ms) / 86400000) AS BIGINT) + 1)) AS d
  FROM timed
),
upto AS (
  SELECT d.d, s.chain, s.block_number, s.ts_ms FROM days d JOIN timed s ON s.ts_ms < (d.d + 1) * 86400000
  WHERE s.block_number IS NOT NULL
),
per_chain AS (SELECT d, chain, max(ts_ms) AS newest, max(block_number) AS tip FROM upto GROUP BY d, chain),
firsts AS (
  SELECT r.d, r.chain, min(r.block_number + 1) AS gap_block
  FROM upto r JOIN per_chain p ON p.d = r.d AND p.chain = r.chain
  WHERE r.ts_ms > p.newest - 604800000
    AND NOT EXISTS (SELECT 1 FROM upto s WHERE s.d = r.d AND s.chain = r.chain AND s.block_number = r.block_number + 1)
  GROUP BY r.d, r.chain
)
SELECT DATE '1970-01-01' + CAST(d.d AS INTEGER) AS as_of, c.chain, f.gap_block, p.tip,
       CASE WHEN p.tip IS NULL THEN 'NO_DATA'
            WHEN f.gap_block IS NOT NULL AND p.tip - f.gap_block > 1000 THEN 'ERROR' ELSE 'INFO' END AS level
FROM days d CROSS JOIN chains c
LEFT JOIN per_chain p ON p.d = d.d AND p.chain = c.chain
LEFT JOIN firsts f ON f.d = d.d AND f.chain = c.chain
