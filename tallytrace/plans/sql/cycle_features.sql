SELECT doc_id, count(*) AS cycle_count, min(cycle_duration_seconds) AS min_cycle_duration,
    greatest(max(cycle_total_amount), 0)::DOUBLE AS max_cycle_amount
FROM (SELECT *, unnest([start_doc, middle_doc, end_doc]) AS doc_id FROM circular_payments)
GROUP BY doc_id
