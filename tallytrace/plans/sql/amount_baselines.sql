SELECT scope, source_file, vendor_id, count(*) AS n, avg(total_amount) AS mean_amount,
    if(count(DISTINCT total_amount) = 1, 1, stddev_samp(total_amount)) AS std_amount
FROM (
    SELECT 'run' AS scope, source_file, 'ALL' AS vendor_id, total_amount FROM document_nodes
    UNION ALL
    SELECT 'vendor', source_file, vendor, total_amount FROM typed_vendor_edges
)
GROUP BY scope, source_file, vendor_id
