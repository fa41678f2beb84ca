-- Ledger rows carrying both a block number and a time, repeats kept.
SELECT chain, block_number, ts_ms FROM scan_state WHERE block_number IS NOT NULL AND ts_ms IS NOT NULL
