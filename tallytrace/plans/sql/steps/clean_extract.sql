-- The extracted lines in the shape of clean lines.
SELECT row_number() OVER (ORDER BY erfassungsuhrzeit NULLS LAST, mandt, bukrs, gjahr, belegnummer, belegposition)
        AS row_id,
    source_file, 'ides' AS dataset_type,
    nullif(belegnummer, '') AS doc_number,
    nullif(belegposition, '') AS line_position,
    kreditor AS vendor_id,
    nullif(sachkonto, '') AS gl_account_id,
    nullif(material, '') AS material_id,
    nullif(buchungsschluessel, '') AS posting_key,
    nullif(soll_haben_kennz, '') AS debit_credit,
    nullif(transaktionsart, '') AS transaction_type,
    betrag_hauswaehr AS amount, label, is_fraud,
    CASE WHEN regexp_full_match(erfassungsuhrzeit, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND erfassungsuhrzeit >= '0001' THEN TRY_CAST(erfassungsuhrzeit AS TIMESTAMP) END AS datetime,
    'sap_ides_1_' || coalesce(doc_number, 'nan') AS doc_id
FROM keyed_vendor_lines
