SELECT label, detector, count(*) AS n_documents,
    count(findings) FILTER (detector = 'any' OR list_contains(findings, detector)) AS n_hit,
    n_hit / n_documents AS hit_rate
FROM (
    SELECT doc_id, label, unnest(['amount', 'chain', 'circular', 'density', 'lapping', 'any']) AS detector
    FROM document_nodes
)
LEFT JOIN audit_worklist USING (doc_id)
GROUP BY label, detector
