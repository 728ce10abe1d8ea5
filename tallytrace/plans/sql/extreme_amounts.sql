SELECT doc_id, source_file, total_amount, label, amount_global_zscore
FROM document_nodes
JOIN amount_zscores USING (doc_id)
WHERE abs(amount_global_zscore) > 3
