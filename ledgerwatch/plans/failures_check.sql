-- Failure events of the log over all time, repeats kept.
SELECT chain, block_number, type FROM scan_log WHERE type IN (2, 5, 14, 25)
