-- Rows and distinct blocks stored per chain and UTC hour.
SELECT chain, make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour, count(*) AS rows,
       count(DISTINCT block_number) AS blocks
FROM scan_state WHERE ts_ms IS NOT NULL
GROUP BY 1, 2
