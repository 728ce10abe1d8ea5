SELECT source_file, end_doc, cycle_vendor, count(*) AS n_matches,
    min(cycle_duration_seconds) AS min_duration_seconds, max(cycle_total_amount) AS max_total_amount
FROM circular_payments
GROUP BY source_file, end_doc, cycle_vendor
