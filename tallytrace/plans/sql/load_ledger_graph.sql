SELECT element, name, count(*) AS n, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_sum
FROM import_records
WHERE element IS NOT NULL
GROUP BY element, name
UNION ALL
SELECT element, 'ALL', count(name), coalesce(sum(amount), 0)::DECIMAL(28, 2)
FROM (SELECT unnest(['node', 'edge']) AS element)
LEFT JOIN import_records USING (element)
GROUP BY element
