-- Ten contracts with the most pending tokens per chain.
WITH per_contract AS (
  SELECT chain, contract,
         count(DISTINCT token_id) FILTER (WHERE state = 0) AS pending,
         count(DISTINCT token_id) FILTER (WHERE state IN (1, 2, 3, 4)) AS processed
  FROM nft_tokens GROUP BY chain, contract
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chain ORDER BY pending DESC, contract) AS rank
  FROM per_contract WHERE pending > 0
)
SELECT chain, CAST(rank AS INTEGER) AS rank, contract, pending, processed FROM ranked WHERE rank <= 10
