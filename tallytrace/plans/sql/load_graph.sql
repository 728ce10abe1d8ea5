SELECT 'node' AS element, coalesce(node_label, 'ALL') AS name, count(*) AS n
FROM winning_nodes
GROUP BY ROLLUP (node_label)
UNION ALL
SELECT 'edge', coalesce(edge_type, 'ALL'), count(*)
FROM resolve_edges
GROUP BY ROLLUP (edge_type)
