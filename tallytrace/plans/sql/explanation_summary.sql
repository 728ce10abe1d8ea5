SELECT expls_file, label, count(*) AS n_lines,
    (sum(count(*)) OVER (PARTITION BY expls_file))::BIGINT AS file_total,
    list_sort(list_distinct([
        max('betrag') FILTER (betrag = 'X'),
        max('betrag_hauswaehr') FILTER (betrag_hauswaehr = 'X'),
        max('kreditor') FILTER (kreditor = 'X'),
        max('material') FILTER (material = 'X'),
        max('menge') FILTER (menge = 'X'),
        max('sachkonto') FILTER (sachkonto = 'X')
    ])) AS altered_fields
FROM fraud_explanations
GROUP BY expls_file, label
QUALIFY label <> ''
