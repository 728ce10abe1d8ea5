WITH RECURSIVE paths AS (
    SELECT source_file, [start_doc, end_doc] AS docs, time_delta_seconds AS elapsed
    FROM temporal_edges
    WHERE time_delta_seconds < 5
    UNION ALL
    SELECT p.source_file, list_append(p.docs, e.end_doc), p.elapsed + e.time_delta_seconds
    FROM paths AS p
    JOIN temporal_edges AS e ON e.start_doc = p.docs[-1]
    WHERE e.time_delta_seconds < 5 AND len(p.docs) < 9
)
SELECT source_file, docs[1] AS start_doc, len(docs) - 1 AS chain_length, docs AS chain_docs,
    elapsed::BIGINT AS total_seconds
FROM paths
WHERE len(docs) >= 4
