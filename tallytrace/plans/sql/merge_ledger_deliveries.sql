SELECT d.*, e.end_doc AS next_doc, e.time_delta_seconds
FROM document_nodes AS d
LEFT JOIN temporal_edges AS e ON e.start_doc = d.doc_id
