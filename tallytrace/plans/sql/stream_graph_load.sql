SELECT node_label, node_id, nullif(node_name, '') AS name,
    (SELECT count(*) FROM resolve_edges WHERE node_label = 'Document' AND start_id = node_id) AS out_degree,
    (SELECT count(*) FROM resolve_edges WHERE end_label = node_label AND end_id = node_id) AS in_degree
FROM winning_nodes
