SELECT source_file, vendor AS vendor_id, starts."timestamp" AS window_start,
    count(*) AS n_documents, sum(total_amount)::DECIMAL(28, 2) AS amount_sum
FROM (SELECT DISTINCT source_file, vendor, "timestamp", t FROM vendor_edge_rows) AS starts
JOIN (SELECT DISTINCT source_file, vendor, doc_id, t, total_amount FROM vendor_edge_rows) AS docs
    USING (source_file, vendor)
WHERE docs.t BETWEEN starts.t AND starts.t + 60
GROUP BY ALL
HAVING count(*) >= 50
