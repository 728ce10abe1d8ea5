SELECT a.doc_id AS start_doc, b.doc_id AS end_doc, 'TEMPORAL_NEXT' AS edge_type,
    (b.t - a.t)::DOUBLE AS time_delta_seconds, a.source_file
FROM timeline AS a
JOIN timeline AS b ON b.source_file = a.source_file AND b.place = a.place + 1
