SELECT (row_number() OVER (ORDER BY time_gap, doc1, doc2, vendor))::INT AS rank, *
FROM lapping_pairs
QUALIFY rank <= 500
