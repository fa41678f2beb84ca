-- Pending tokens per chain by age against the newest update of the table.
WITH pending AS (
  SELECT DISTINCT chain, contract, token_id, updated_ms FROM nft_tokens WHERE state = 0
),
aged AS (
  SELECT chain, contract, token_id, (SELECT max(updated_ms) FROM nft_tokens) - updated_ms AS age FROM pending
)
SELECT chain,
       CASE WHEN age < 86400000 THEN '<1d' WHEN age < 604800000 THEN '1-7d' ELSE '>7d' END AS bucket,
       count(DISTINCT (contract, token_id)) AS tokens
FROM aged GROUP BY 1, 2
