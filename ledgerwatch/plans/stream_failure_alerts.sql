-- Every failure event of the log with its time, repeats kept.
SELECT chain, block_number, type, ts_ms FROM scan_log WHERE type IN (2, 5, 14, 25)
