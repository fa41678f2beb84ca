-- Blocks first stored more than a day after the earliest first storage of a higher block.
WITH firsts AS (
  SELECT chain, block_number, min(ts_ms) AS first_ts FROM scan_state
  WHERE block_number IS NOT NULL AND ts_ms IS NOT NULL GROUP BY chain, block_number
),
later AS (
  SELECT chain, block_number, first_ts,
         min(first_ts) OVER (PARTITION BY chain ORDER BY block_number DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successor_min_ts_ms
  FROM firsts
)
SELECT chain, block_number, first_ts AS first_ts_ms, successor_min_ts_ms FROM later
WHERE successor_min_ts_ms IS NOT NULL AND first_ts - successor_min_ts_ms > 86400000
