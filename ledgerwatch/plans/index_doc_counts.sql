-- Live documents, archived copies, snapshots and distinct documents per log index.
SELECT index_name, count(*) FILTER (WHERE snapshot IS NULL) AS live_docs, count(snapshot) AS archived_rows,
       count(DISTINCT snapshot) AS snapshots, count(DISTINCT doc_id) AS docs
FROM log_records GROUP BY index_name
