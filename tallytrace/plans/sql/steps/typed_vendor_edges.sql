SELECT * FROM vendor_edge_rows WHERE edge_type <> 'RELATED_TO'
