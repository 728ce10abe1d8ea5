SELECT node_label, node_id, nullif(last(node_name ORDER BY delivery_no, row_id), '') AS name,
    min(delivery_no) AS first_delivery, max(delivery_no) AS last_delivery
FROM import_nodes
WHERE node_label IN ('Vendor', 'Account', 'Material') AND node_id <> ''
GROUP BY node_label, node_id
