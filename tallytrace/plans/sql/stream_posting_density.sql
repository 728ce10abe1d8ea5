SELECT source_file, date_trunc('minute', datetime) AS window_start, count(*) AS n_lines,
    count(DISTINCT doc_id) AS n_documents, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_sum,
    n_documents >= 15 AS high_density
FROM clean_lines
WHERE datetime IS NOT NULL
GROUP BY source_file, window_start
