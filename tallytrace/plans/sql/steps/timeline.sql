-- The documents with their time in seconds and their place in the run.
SELECT *, epoch("timestamp")::BIGINT AS t,
    row_number() OVER (PARTITION BY source_file ORDER BY "timestamp" NULLS LAST, doc_id) AS place
FROM document_nodes
