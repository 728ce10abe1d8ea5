SELECT row_id, source_file, dataset_type,
    nullif(belegnummer, '') AS doc_number,
    nullif(belegposition, '') AS line_position,
    nullif(kreditor, '') AS vendor_id,
    nullif(sachkonto, '') AS gl_account_id,
    nullif(material, '') AS material_id,
    nullif(buchungsschluessel, '') AS posting_key,
    nullif(soll_haben_kennz, '') AS debit_credit,
    nullif(transaktionsart, '') AS transaction_type,
    amount,
    nullif(erfassungsuhrzeit, '') AS "timestamp",
    coalesce(nullif(raw.label, ''), 'NonFraud') AS label,
    nullif(kostenstelle, '') AS cost_centre,
    nullif(hauptbuchkonto, '') AS gl_account_alt,
    nullif(betrag, '') AS amount_alt,
    CASE WHEN regexp_full_match(erfassungsuhrzeit, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN run_date + TRY_CAST(erfassungsuhrzeit AS TIME) END AS datetime,
    (coalesce(raw.label, '') NOT IN ('', 'NonFraud'))::INT AS is_fraud,
    replace(source_file, '.csv', '') || '_' || coalesce(doc_number, 'nan') AS doc_id,
    doc_id || '_' || coalesce(line_position, 'nan') AS line_item_id
FROM raw_amounts AS raw
LEFT JOIN ledger_runs USING (source_file)
