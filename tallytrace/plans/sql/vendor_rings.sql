WITH RECURSIVE reach AS (
    SELECT source_file, payer, payee FROM transfers
    UNION
    SELECT r.source_file, r.payer, t.payee
    FROM reach AS r
    JOIN transfers AS t ON t.source_file = r.source_file AND t.payer = r.payee
)
SELECT source_file, payer AS vendor_id, min(payee) AS ring_id, count(DISTINCT payee) AS ring_size,
    count(t.payee) AS n_transfers
FROM (SELECT * FROM reach INTERSECT SELECT source_file, payee, payer FROM reach)
LEFT JOIN transfers AS t USING (source_file, payer, payee)
GROUP BY source_file, payer
