-- Items per chain and state, counting non-NULL block numbers.
SELECT chain, state, count(block_number) AS n_items FROM nft_tokens GROUP BY chain, state
