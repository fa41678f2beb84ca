-- One row per token: its copy with the greatest update time.
SELECT DISTINCT chain, contract, token_id, block_number, state, metadata_uri, updated_ms
FROM nft_tokens t
WHERE updated_ms = (SELECT max(updated_ms) FROM nft_tokens u
                    WHERE u.chain = t.chain AND u.contract = t.contract AND u.token_id = t.token_id)
