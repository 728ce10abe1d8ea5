SELECT end_label AS node_label, end_id AS node_id, first(entity ORDER BY row_id) AS name
FROM mentions
GROUP BY end_label, end_id
