-- Every record of the cleaned master file and the eight import files.
SELECT 'master_cleaned' AS output_name, NULL AS element, NULL AS name, amount, label FROM clean_lines
UNION ALL
SELECT 'nodes_documents', 'node', 'Document', total_amount, label FROM document_nodes
UNION ALL
SELECT 'nodes_' || lower(node_label) || 's', 'node', node_label, NULL, NULL FROM entity_nodes
UNION ALL
SELECT 'edges_doc_' || lower(end_label), 'edge', edge_type, amount, label FROM entity_edges
UNION ALL
SELECT 'edges_temporal', 'edge', edge_type, NULL, NULL FROM temporal_edges
