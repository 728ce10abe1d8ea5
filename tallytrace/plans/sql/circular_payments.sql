SELECT a.source_file, a.doc_id AS start_doc, b.doc_id AS middle_doc, c.doc_id AS end_doc,
    a.vendor AS cycle_vendor, b.vendor AS middle_vendor,
    c.t - a.t AS cycle_duration_seconds,
    (a.total_amount + b.total_amount + c.total_amount)::DECIMAL(28, 2) AS cycle_total_amount
FROM typed_vendor_edges AS a
JOIN typed_vendor_edges AS c
    ON c.source_file = a.source_file AND c.vendor = a.vendor AND c.t > a.t AND c.t <= a.t + 300
JOIN typed_vendor_edges AS b
    ON b.source_file = a.source_file AND b.vendor <> a.vendor AND b.t > a.t AND b.t < c.t
