SELECT row_id, doc_id, source_file, gl_account_id, amount,
    count(*) OVER account AS n_postings,
    round((amount - avg(amount) OVER account) / coalesce(nullif(stddev_samp(amount) OVER account, 0), 1), 4)
        AS account_zscore
FROM clean_lines
WHERE gl_account_id IS NOT NULL AND amount IS NOT NULL
WINDOW account AS (PARTITION BY source_file, gl_account_id)
QUALIFY abs(account_zscore) > 3
