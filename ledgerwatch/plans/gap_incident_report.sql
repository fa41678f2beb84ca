-- Every missing run of blocks with its time, its failed blocks, its NFT items and the ingesters up at the time.
WITH keys AS (SELECT DISTINCT chain, block_number FROM scan_state WHERE block_number IS NOT NULL),
ordered AS (SELECT chain, block_number, lead(block_number) OVER (PARTITION BY chain ORDER BY block_number) AS nxt FROM keys),
gaps AS (SELECT chain, block_number + 1 AS gap_from, nxt - 1 AS gap_to FROM ordered WHERE nxt > block_number + 1),
times AS (SELECT chain, block_number, min(ts_ms) AS ts_ms FROM scan_state GROUP BY chain, block_number),
timed AS (
  SELECT g.chain, g.gap_from, g.gap_to, b.ts_ms AS before_ms, a.ts_ms AS after_ms
  FROM gaps g
  LEFT JOIN times b ON b.chain = g.chain AND b.block_number = g.gap_from - 1
  LEFT JOIN times a ON a.chain = g.chain AND a.block_number = g.gap_to + 1
),
failed AS (
  SELECT chain, block_number FROM scan_failures
  UNION
  SELECT chain, block_number FROM scan_log WHERE type IN (2, 5, 14, 25)
),
failures AS (
  SELECT g.chain, g.gap_from, count(*) AS n FROM gaps g
  JOIN failed f ON f.chain = g.chain AND f.block_number BETWEEN g.gap_from AND g.gap_to GROUP BY ALL
),
items AS (
  SELECT g.chain, g.gap_from, count(DISTINCT (t.contract, t.token_id)) AS n FROM gaps g
  JOIN nft_tokens t ON t.chain = g.chain AND t.block_number BETWEEN g.gap_from AND g.gap_to GROUP BY ALL
),
ups AS (
  SELECT t.chain, t.gap_from, count(*) AS n FROM timed t
  JOIN allocs a ON a.job = 'continuous-' || t.chain AND a.status <> 'pending'
    AND a.created_ms <= greatest(t.before_ms, t.after_ms) AND (a.status = 'running' OR a.modified_ms >= least(t.before_ms, t.after_ms))
  WHERE t.before_ms IS NOT NULL AND t.after_ms IS NOT NULL GROUP BY ALL
)
SELECT t.chain, t.gap_from, t.gap_to, t.before_ms, t.after_ms, coalesce(f.n, 0) AS failed_blocks, coalesce(i.n, 0) AS tokens,
       CASE WHEN t.before_ms IS NOT NULL AND t.after_ms IS NOT NULL THEN coalesce(u.n, 0) END AS ingesters
FROM timed t
LEFT JOIN failures f ON f.chain = t.chain AND f.gap_from = t.gap_from
LEFT JOIN items i ON i.chain = t.chain AND i.gap_from = t.gap_from
LEFT JOIN ups u ON u.chain = t.chain AND u.gap_from = t.gap_from
