-- Hours whose distinct stored blocks are far from the chain's lower-median hour (robust z-score > 5).
WITH hourly AS (
  SELECT chain, (ts_ms - ts_ms % 3600000) AS h, count(DISTINCT block_number) AS blocks
  FROM scan_state WHERE ts_ms IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT chain, min(h) AS lo, max(h) AS hi FROM hourly GROUP BY chain),
grid AS (SELECT chain, unnest(range(lo, hi + 1, 3600000)) AS h FROM span),
filled AS (SELECT g.chain, g.h, coalesce(x.blocks, 0) AS blocks FROM grid g LEFT JOIN hourly x ON x.chain = g.chain AND x.h = g.h),
med AS (SELECT chain, quantile_disc(blocks, 0.5) AS m FROM filled GROUP BY chain),
dev AS (SELECT f.*, m.m, abs(f.blocks - m.m) AS d FROM filled f JOIN med m ON m.chain = f.chain),
mad AS (SELECT chain, quantile_disc(d, 0.5) AS mad FROM dev GROUP BY chain)
SELECT d.chain, make_timestamp(d.h * 1000) AS hour, d.blocks, (d.blocks - d.m) / (1.4826 * a.mad) AS score
FROM dev d JOIN mad a ON a.chain = d.chain
WHERE a.mad > 0 AND d.d > 5 * 1.4826 * a.mad
