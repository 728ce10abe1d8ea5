SELECT doc_id,
    any_value(doc_number ORDER BY row_id) AS doc_number,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
    count(line_position) AS line_count,
    min(datetime) AS "timestamp",
    any_value(transaction_type ORDER BY row_id) AS transaction_type,
    coalesce(any_value(nullif(label, 'NonFraud') ORDER BY row_id), 'NonFraud') AS label,
    max(is_fraud) AS is_fraud,
    any_value(source_file ORDER BY row_id) AS source_file,
    any_value(dataset_type ORDER BY row_id) AS dataset_type
FROM clean_lines
GROUP BY doc_id
