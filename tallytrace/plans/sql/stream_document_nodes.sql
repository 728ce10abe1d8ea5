SELECT * FROM document_nodes
