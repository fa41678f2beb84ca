-- Least-squares block rate over the recent window and the tip it predicts one day after the newest row.
WITH newest AS (SELECT chain, max(ts_ms) AS newest FROM scan_state GROUP BY chain),
firsts AS (
  SELECT chain, block_number, min(ts_ms) AS first_ts FROM scan_state
  WHERE block_number IS NOT NULL AND ts_ms IS NOT NULL GROUP BY chain, block_number
),
points AS (
  SELECT f.chain, n.newest, CAST(f.first_ts AS DOUBLE) AS x, CAST(f.block_number AS DOUBLE) AS y
  FROM firsts f JOIN newest n ON n.chain = f.chain WHERE f.first_ts >= n.newest - 604800000
)
SELECT chain, count(*) AS points, regr_slope(y, x) * 1000 AS blocks_per_s,
       avg(y) + regr_slope(y, x) * (any_value(newest) + 86400000 - avg(x)) AS forecast_tip
FROM points GROUP BY chain HAVING min(x) < max(x)
