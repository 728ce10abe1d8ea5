SELECT * FROM typed_vendor_edges QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY row_id DESC) = 1
