SELECT c.source_file,
    (row_number() OVER (PARTITION BY c.source_file ORDER BY chain_length DESC, place))::INT AS rank,
    start_doc, chain_length, chain_docs, total_seconds
FROM rapid_chains AS c
JOIN timeline ON doc_id = start_doc
QUALIFY rank <= 100
