-- Snapshots and used bytes per host and pool over distinct (host, snapshot).
WITH snaps AS (SELECT host, snapshot, any_value(used_bytes) AS used_bytes FROM fs_snapshots GROUP BY host, snapshot)
SELECT host, split_part(snapshot, '/', 1) AS pool, count(*) AS snapshots, CAST(sum(used_bytes) AS BIGINT) AS used_bytes,
       host IN (SELECT host FROM nodes) AS in_fleet
FROM snaps GROUP BY 1, 2
