SELECT source_file, field, value, count(*) AS n,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY source_file, field) AS pct
FROM (
    SELECT source_file, 'label' AS field, label AS value FROM ledger_lines
    UNION ALL
    SELECT source_file, 'transaction_type', transaktionsart FROM ledger_lines
)
GROUP BY source_file, field, value
QUALIFY value <> ''
