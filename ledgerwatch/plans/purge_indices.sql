-- The live set without the listed indices.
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
)
SELECT index_name, snapshot, doc_id, ts_ms, level, service, message FROM log_records r
WHERE snapshot IS NULL AND index_name NOT IN (SELECT index_name FROM manifest)
