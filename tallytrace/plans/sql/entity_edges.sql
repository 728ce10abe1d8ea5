SELECT row_id, end_label, doc_id, end_id,
    CASE end_label
        WHEN 'Vendor' THEN CASE transaction_type
            WHEN 'Kreditorische Rechnung' THEN 'INVOICED_BY'
            WHEN 'Kreditorische Gutschrift' THEN 'CREDITED_BY'
            WHEN 'Materialzugang' THEN 'RECEIVED_FROM'
            WHEN 'Sachkontenbuchung' THEN 'POSTED_VIA'
            ELSE 'RELATED_TO' END
        WHEN 'Material' THEN CASE transaction_type
            WHEN 'Materialzugang' THEN 'MATERIAL_RECEIVED'
            WHEN 'Materialabgang' THEN 'MATERIAL_WITHDRAWN'
            ELSE 'INVOLVES_MATERIAL' END
        ELSE 'POSTED_TO'
    END AS edge_type,
    amount, debit_credit,
    if(end_label = 'Material', NULL, posting_key) AS posting_key,
    datetime AS "timestamp",
    label,
    if(end_label = 'Vendor', is_fraud, NULL) AS is_fraud
FROM mentions
