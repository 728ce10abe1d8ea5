-- Every vendor edge with its document's run, time, total and class.
SELECT e.row_id, doc_id, e.end_id AS vendor, e.edge_type, e.amount,
    d.source_file, d."timestamp", d.t, d.total_amount, d.is_fraud
FROM entity_edges AS e
JOIN timeline AS d USING (doc_id)
WHERE e.end_label = 'Vendor'
