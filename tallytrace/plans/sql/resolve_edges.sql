SELECT row_id, start_id, end_label, end_id, edge_type,
    CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(TRY_CAST(trim(amount) AS DECIMAL(38, 20)) AS DECIMAL(18, 2)) END AS amount,
    nullif(debit_credit, '') AS debit_credit,
    nullif(posting_key, '') AS posting_key,
    CASE WHEN regexp_full_match(posted_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND posted_at >= '0001' THEN TRY_CAST(posted_at AS TIMESTAMP) END AS "timestamp",
    nullif(label, '') AS label,
    CASE WHEN regexp_full_match(time_delta_seconds, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(time_delta_seconds AS DOUBLE) END AS time_delta_seconds
FROM import_edges AS e
SEMI JOIN winning_nodes AS s ON s.node_label = 'Document' AND s.node_id = e.start_id
SEMI JOIN winning_nodes AS n ON n.node_label = e.end_label AND n.node_id = e.end_id
