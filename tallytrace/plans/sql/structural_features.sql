SELECT d.doc_id,
    count(*) FILTER (e.end_label = 'Vendor') AS vendor_edges,
    count(*) FILTER (e.end_label = 'Account') AS account_edges,
    count(*) FILTER (e.end_label = 'Material') AS material_edges,
    count(e.end_label) AS total_degree,
    coalesce(max(incoming.time_delta_seconds), 0) AS time_from_prev,
    coalesce(max(outgoing.time_delta_seconds), 0) AS time_to_next
FROM document_nodes AS d
LEFT JOIN entity_edges AS e ON e.doc_id = d.doc_id AND e.edge_type <> 'RELATED_TO'
LEFT JOIN temporal_edges AS incoming ON incoming.end_doc = d.doc_id
LEFT JOIN temporal_edges AS outgoing ON outgoing.start_doc = d.doc_id
GROUP BY d.doc_id
