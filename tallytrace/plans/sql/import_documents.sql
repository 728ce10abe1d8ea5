SELECT node_id AS doc_id,
    nullif(node_name, '') AS doc_number,
    CASE WHEN regexp_full_match(total_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(TRY_CAST(trim(total_amount) AS DECIMAL(38, 20)) AS DECIMAL(18, 2)) END AS total_amount,
    CASE WHEN regexp_full_match(line_count, ' *[+-]?\d+ *') THEN TRY_CAST(line_count AS BIGINT) END AS line_count,
    CASE WHEN regexp_full_match(posted_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND posted_at >= '0001' THEN TRY_CAST(posted_at AS TIMESTAMP) END AS "timestamp",
    nullif(transaction_type, '') AS transaction_type,
    nullif(label, '') AS label,
    if(is_fraud IN ('true', 'True', '1'), 1, 0) AS is_fraud,
    nullif(source_file, '') AS source_file,
    nullif(dataset_type, '') AS dataset_type
FROM winning_nodes
WHERE node_label = 'Document'
