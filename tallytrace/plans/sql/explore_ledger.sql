SELECT source_file,
    count(*) AS n_rows,
    count(DISTINCT nullif(kreditor, '')) AS n_vendors,
    count(DISTINCT nullif(sachkonto, '')) AS n_accounts,
    count(DISTINCT nullif(belegnummer, '')) AS n_documents,
    count(DISTINCT nullif(erfassungsuhrzeit, '')) AS n_times,
    count(*) - count(nullif(erfassungsuhrzeit, '')) AS n_null_times,
    coalesce(list(erfassungsuhrzeit ORDER BY row_id) FILTER (erfassungsuhrzeit <> ''), [])[1:5] AS time_samples,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    avg(amount) AS mean_amount,
    median(amount::DOUBLE) AS median_amount
FROM raw_amounts
GROUP BY source_file
