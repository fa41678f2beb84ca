-- One row per snapshot listed on a valid catalog page.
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
)
SELECT page_id, snapshot, indices, state, start_ms FROM catalog
