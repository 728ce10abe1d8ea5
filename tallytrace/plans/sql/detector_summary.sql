WITH runs AS (
    SELECT detector, source_file, count(*) AS n_matches, list_unique(flatten(list(docs)))::BIGINT AS n_documents
    FROM (
        SELECT 'circular' AS detector, source_file, [start_doc, middle_doc, end_doc] AS docs FROM circular_payments
        UNION ALL
        SELECT 'lapping', source_file, [doc1, doc2] FROM lapping_pairs
        UNION ALL
        SELECT 'chain', source_file, chain_docs FROM rapid_chains
    )
    GROUP BY detector, source_file
)
SELECT * FROM runs
UNION ALL
SELECT detector, 'ALL', coalesce(sum(n_matches), 0)::BIGINT, coalesce(sum(n_documents), 0)::BIGINT
FROM (SELECT unnest(['circular', 'lapping', 'chain']) AS detector)
LEFT JOIN runs USING (detector)
GROUP BY detector
