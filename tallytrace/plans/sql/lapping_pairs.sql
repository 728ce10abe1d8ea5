SELECT a.source_file, a.doc_id AS doc1, b.doc_id AS doc2, a.vendor,
    a.total_amount AS amount1, b.total_amount AS amount2,
    2 * abs(amount1 - amount2)::DOUBLE / (amount1 + amount2)::DOUBLE AS amount_diff_ratio,
    b.t - a.t AS time_gap
FROM vendor_edge_rows AS a
JOIN vendor_edge_rows AS b
    ON b.source_file = a.source_file AND b.vendor = a.vendor AND b.t > a.t AND b.t <= a.t + 300
WHERE a.edge_type IN ('INVOICED_BY', 'RECEIVED_FROM') AND b.edge_type IN ('INVOICED_BY', 'RECEIVED_FROM')
    AND amount1 > 0 AND amount2 > 0 AND 10 * abs(amount1 - amount2) < amount1 + amount2
