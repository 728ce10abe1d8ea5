SELECT source_file,
    (row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, kreditor))::INT AS rank,
    kreditor AS vendor_id,
    count(*) AS n_lines
FROM ledger_lines
WHERE kreditor <> ''
GROUP BY source_file, kreditor
QUALIFY rank <= 5
