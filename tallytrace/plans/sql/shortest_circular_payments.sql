SELECT source_file,
    (row_number() OVER (
        PARTITION BY source_file
        ORDER BY cycle_duration_seconds, start_doc, middle_doc, end_doc, cycle_vendor, middle_vendor
    ))::INT AS rank,
    * EXCLUDE (source_file)
FROM circular_payments
QUALIFY rank <= 100
