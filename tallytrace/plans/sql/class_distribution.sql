SELECT if(is_fraud = 1, 'FRAUD', 'CLEAN') AS class_name, count(*) AS n_documents,
    100 * count(*) / sum(count(*)) OVER () AS pct
FROM document_nodes
GROUP BY is_fraud
