-- Duplicated blocks per chain and UTC day of first storage.
WITH per_block AS (
  SELECT chain, block_number, count(*) AS n, count(ts_ms) AS timed, min(ts_ms) AS first_ts, max(ts_ms) AS last_ts
  FROM scan_state WHERE block_number IS NOT NULL
  GROUP BY chain, block_number HAVING count(*) >= 2
)
SELECT chain,
       CASE WHEN first_ts IS NULL THEN NULL ELSE DATE '1970-01-01' + CAST(floor(first_ts / 86400000) AS INTEGER) END AS day,
       count(*) AS dup_blocks,
       CAST(sum(n - 1) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE timed = 0 OR (timed = n AND first_ts = last_ts)) AS same_ts_blocks
FROM per_block
GROUP BY 1, 2
