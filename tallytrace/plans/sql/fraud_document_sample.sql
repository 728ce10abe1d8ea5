SELECT doc_id, label, total_amount, "timestamp"
FROM import_documents
QUALIFY if(max(is_fraud) OVER () = 1, is_fraud = 1, label <> 'NonFraud')
ORDER BY doc_id
LIMIT 10
