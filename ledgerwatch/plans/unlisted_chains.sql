-- Chains in ledger-side tables that the chain list lacks, with their row counts per table.
WITH names AS (
  SELECT chain FROM scan_state UNION SELECT chain FROM scan_log UNION SELECT chain FROM scan_failures
  UNION SELECT chain FROM nft_tokens
)
SELECT n.chain,
       (SELECT count(*) FROM scan_state t WHERE t.chain = n.chain) AS ledger_rows,
       (SELECT count(*) FROM scan_log t WHERE t.chain = n.chain) AS log_rows,
       (SELECT count(*) FROM scan_failures t WHERE t.chain = n.chain) AS failure_rows,
       (SELECT count(*) FROM nft_tokens t WHERE t.chain = n.chain) AS item_rows
FROM names n WHERE n.chain NOT IN (SELECT chain FROM chains)
