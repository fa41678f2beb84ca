-- The inventory left after deleting the default cleanup plan.
SELECT host, snapshot, used_bytes, referenced_bytes, created_ms FROM fs_snapshots f
WHERE NOT (regexp_matches(snapshot, 'data-pool') AND host IN (SELECT host FROM nodes))
