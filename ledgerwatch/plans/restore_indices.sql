-- The live set plus the listed indices restored from their greatest listed snapshot.
WITH valid AS (
  SELECT page_id, doc FROM snapshot_pages
  WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, '$.snapshots') = 'ARRAY', false)
             ELSE false END
),
catalog AS (
  SELECT page_id, s.snapshot AS snapshot, coalesce(s.indices, []::VARCHAR[]) AS indices, s.state AS state,
         s.start_time_in_millis AS start_ms
  FROM (
    SELECT page_id, unnest(from_json(doc -> 'snapshots',
      '[{"snapshot":"VARCHAR","indices":["VARCHAR"],"state":"VARCHAR","start_time_in_millis":"BIGINT"}]')) AS s
    FROM valid
  )
),
manifest AS (
  SELECT DISTINCT indices[1] AS index_name, snapshot FROM catalog
  WHERE len(indices) > 0 AND regexp_matches(indices[1], 'edge-api-')
),
chosen AS (SELECT index_name, max(snapshot) AS snapshot FROM manifest GROUP BY index_name),
todo AS (SELECT * FROM chosen c WHERE NOT EXISTS (SELECT 1 FROM log_records r WHERE r.index_name = c.index_name AND r.snapshot IS NULL))
SELECT index_name, snapshot, doc_id, ts_ms, level, service, message FROM log_records WHERE snapshot IS NULL
UNION ALL
SELECT r.index_name, NULL, r.doc_id, r.ts_ms, r.level, r.service, r.message
FROM log_records r JOIN todo t ON t.index_name = r.index_name AND t.snapshot = r.snapshot
