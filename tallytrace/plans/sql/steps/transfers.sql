-- Neighbouring vendor documents that go to different vendors within five minutes.
SELECT source_file, vendor AS payer, lead(vendor) OVER run AS payee
FROM last_vendor_edges
WHERE t IS NOT NULL
WINDOW run AS (PARTITION BY source_file ORDER BY t, doc_id)
QUALIFY payee <> payer AND lead(t) OVER run - t BETWEEN 1 AND 300
