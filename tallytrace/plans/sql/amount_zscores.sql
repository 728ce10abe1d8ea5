SELECT d.doc_id,
    round((d.total_amount - r.mean_amount) / r.std_amount, 4) + 0 AS amount_global_zscore,
    coalesce(round((d.total_amount - v.mean_amount) / v.std_amount, 4), 0) + 0 AS amount_vendor_zscore,
    coalesce(v.n, 0) AS vendor_doc_count
FROM document_nodes AS d
JOIN amount_baselines AS r ON r.scope = 'run' AND r.source_file = d.source_file
LEFT JOIN last_vendor_edges AS e ON e.doc_id = d.doc_id
LEFT JOIN amount_baselines AS v ON v.scope = 'vendor' AND v.source_file = d.source_file AND v.vendor_id = e.vendor
