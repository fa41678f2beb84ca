-- Tokens per chain, state and lower-cased metadata URI scheme.
SELECT chain, state,
       CASE WHEN metadata_uri IS NULL OR strpos(metadata_uri, ':') = 0 THEN 'none'
            ELSE lower(split_part(metadata_uri, ':', 1)) END AS scheme,
       count(DISTINCT (contract, token_id)) AS tokens
FROM nft_tokens GROUP BY 1, 2, 3
