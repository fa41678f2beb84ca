-- Distinct snapshots on fleet hosts whose name contains a match of 'data-pool'.
SELECT DISTINCT host, snapshot FROM fs_snapshots
WHERE regexp_matches(snapshot, 'data-pool') AND host IN (SELECT host FROM nodes)
