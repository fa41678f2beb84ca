-- Failed blocks per chain, those stored at or after their first failure, and the delay until then.
WITH failed AS (
  SELECT chain, block_number, min(ts_ms) AS first_failed FROM scan_failures GROUP BY chain, block_number
),
resolved AS (
  SELECT f.chain, f.block_number, min(s.ts_ms) - f.first_failed AS latency
  FROM failed f JOIN scan_state s ON s.chain = f.chain AND s.block_number = f.block_number
  WHERE s.ts_ms IS NOT NULL AND s.ts_ms >= f.first_failed
  GROUP BY f.chain, f.block_number, f.first_failed
)
SELECT f.chain,
       count(*) AS failed_blocks,
       count(r.latency) AS resolved_blocks,
       count(*) - count(r.latency) AS unresolved_blocks,
       avg(r.latency) AS avg_latency_ms,
       max(r.latency) AS max_latency_ms
FROM failed f LEFT JOIN resolved r ON r.chain = f.chain AND r.block_number = f.block_number
GROUP BY f.chain
