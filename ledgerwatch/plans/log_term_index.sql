-- Documents of each log index that contain a term, each document read from its live or newest archived copy.
WITH documents AS (
    SELECT index_name, doc_id, message
    FROM log_records
    QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY snapshot DESC NULLS FIRST) = 1
), terms AS (
    SELECT index_name, doc_id, translate(
        unnest(regexp_split_to_array(regexp_replace(message, '\x1b\[[0-9;]*[A-Za-z]', '', 'g'), '[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM documents
)
SELECT term, index_name, count(DISTINCT doc_id) AS documents
FROM terms
WHERE term <> ''
GROUP BY ALL
