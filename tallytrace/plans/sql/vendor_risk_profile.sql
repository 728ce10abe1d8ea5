SELECT *,
    (SELECT count(*) FROM circular_payments WHERE cycle_vendor = vendor_id) AS n_cycles,
    (SELECT count(*) FROM circular_payments WHERE middle_vendor = vendor_id) AS n_cycles_as_middle,
    (SELECT count(*) FROM lapping_pairs WHERE vendor = vendor_id) AS n_lapping_pairs
FROM (
    SELECT vendor AS vendor_id,
        count(DISTINCT source_file) AS n_runs,
        count(DISTINCT doc_id) AS n_documents,
        count(DISTINCT doc_id) FILTER (is_fraud = 1) AS n_fraud_documents,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_sum
    FROM vendor_edge_rows
    GROUP BY vendor
)
