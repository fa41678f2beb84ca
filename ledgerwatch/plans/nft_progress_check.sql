-- Processed and remaining items per listed chain.
SELECT c.chain,
       count(t.block_number) FILTER (WHERE t.state IN (1, 2, 3, 4)) AS processed,
       count(t.block_number) FILTER (WHERE t.state = 0) AS remaining
FROM chains c LEFT JOIN nft_tokens t ON t.chain = c.chain
GROUP BY c.chain
