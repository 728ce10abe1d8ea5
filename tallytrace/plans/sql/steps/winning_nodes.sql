-- Per key, the first delivered row of a document and the last of any other node.
SELECT *
FROM import_nodes
WHERE node_id <> ''
QUALIFY 1 = if(
    node_label = 'Document',
    row_number() OVER (PARTITION BY node_label, node_id ORDER BY delivery_no, row_id),
    row_number() OVER (PARTITION BY node_label, node_id ORDER BY delivery_no DESC, row_id DESC)
)
