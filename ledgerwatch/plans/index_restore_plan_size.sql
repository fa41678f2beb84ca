-- Documents and indices that restoring every listed index would bring back, by snapshot.
WITH valid AS (
  SELECT doc::JSON AS doc FROM snapshot_pages WHERE json_valid(doc) AND json_type(doc, '$.snapshots') = 'ARRAY'
),
snapshots AS (SELECT unnest(json_extract(doc, '$.snapshots[*]')) AS s FROM valid),
manifest AS (
  SELECT DISTINCT json_extract_string(s, '$.snapshot') AS snapshot, unnest(json_extract_string(s, '$.indices[*]')) AS index_name FROM snapshots
),
lines AS (SELECT * FROM manifest WHERE snapshot IS NOT NULL AND index_name IS NOT NULL),
todo AS (
  SELECT index_name, max(snapshot) AS snapshot FROM lines
  WHERE index_name NOT IN (SELECT index_name FROM log_records WHERE snapshot IS NULL) GROUP BY index_name
)
SELECT l.snapshot, count(*) AS listed_indices, count(t.index_name) AS indices, coalesce(sum(d.n), 0)::BIGINT AS documents
FROM lines l
LEFT JOIN todo t ON t.snapshot = l.snapshot AND t.index_name = l.index_name
LEFT JOIN (SELECT index_name, snapshot, count(*) AS n FROM log_records GROUP BY ALL) d ON d.snapshot = t.snapshot AND d.index_name = t.index_name
GROUP BY l.snapshot
