-- Every document once: from its live copy, else from that of the greatest snapshot name.
SELECT index_name, doc_id, ts_ms, level, service, message, snapshot IS NULL AS live,
       (SELECT count(DISTINCT s.snapshot) FROM log_records s WHERE s.index_name = r.index_name AND s.doc_id = r.doc_id) AS snapshots
FROM log_records r
QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY snapshot DESC NULLS FIRST) = 1
