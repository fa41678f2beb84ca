-- Old live indices held exactly by a successful snapshot.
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
as_of AS (SELECT DATE '1970-01-01' + CAST(floor(max(ts_ms) / 86400000) AS INTEGER) AS d FROM log_records),
candidates AS (
  SELECT index_name, count(*) AS live_docs FROM log_records WHERE snapshot IS NULL
  GROUP BY index_name
  HAVING TRY_CAST(right(index_name, 10) AS DATE) < (SELECT d FROM as_of) - 3
),
listing AS (SELECT DISTINCT snapshot, unnest(indices) AS index_name FROM catalog WHERE state = 'SUCCESS'),
qualifying AS (
  SELECT c.index_name, l.snapshot FROM candidates c JOIN listing l ON l.index_name = c.index_name
  WHERE NOT EXISTS (
      SELECT doc_id FROM log_records r WHERE r.index_name = c.index_name AND r.snapshot IS NULL
      EXCEPT SELECT doc_id FROM log_records r WHERE r.index_name = c.index_name AND r.snapshot = l.snapshot)
    AND NOT EXISTS (
      SELECT doc_id FROM log_records r WHERE r.index_name = c.index_name AND r.snapshot = l.snapshot
      EXCEPT SELECT doc_id FROM log_records r WHERE r.index_name = c.index_name AND r.snapshot IS NULL)
)
SELECT c.index_name, max(q.snapshot) AS snapshot, c.live_docs
FROM candidates c JOIN qualifying q ON q.index_name = c.index_name
GROUP BY c.index_name, c.live_docs
