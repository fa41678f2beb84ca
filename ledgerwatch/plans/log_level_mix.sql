-- Distinct documents per service, UTC day and trimmed upper-cased level.
SELECT service, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day, upper(trim(level)) AS level,
       count(DISTINCT doc_id) AS docs
FROM log_records GROUP BY 1, 2, 3
