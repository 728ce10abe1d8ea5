SELECT node_label,
    count(*) AS n_rows,
    count(*) FILTER (coalesce(node_id, '') = '') AS n_missing_keys,
    count(DISTINCT nullif(node_id, '')) AS n_keys,
    count(DISTINCT nullif(node_id, '')) FILTER (copies > 1) AS n_duplicate_keys,
    n_missing_keys = 0 AND n_duplicate_keys = 0 AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY node_label, node_id) AS copies FROM import_nodes)
GROUP BY node_label
