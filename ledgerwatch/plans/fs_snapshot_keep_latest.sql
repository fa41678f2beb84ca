-- Automatic snapshots beyond the newest seven of each host and dataset.
WITH snaps AS (SELECT DISTINCT host, snapshot, created_ms FROM fs_snapshots),
auto AS (
  SELECT *, split_part(snapshot, '@', 1) AS dataset FROM snaps
  WHERE strpos(snapshot, '@') > 0 AND starts_with(substr(snapshot, strpos(snapshot, '@') + 1), 'auto-')
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY host, dataset ORDER BY created_ms DESC, snapshot DESC) AS rn FROM auto)
SELECT host, snapshot, created_ms FROM ranked WHERE rn > 7
