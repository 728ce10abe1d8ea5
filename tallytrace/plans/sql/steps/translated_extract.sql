-- The clean extract with descriptions in place of its document type codes.
SELECT * REPLACE (
    CASE transaction_type
        WHEN 'KR' THEN 'Kreditorische Rechnung'
        WHEN 'RE' THEN 'Kreditorische Rechnung'
        WHEN 'KG' THEN 'Kreditorische Gutschrift'
        WHEN 'WE' THEN 'Materialzugang'
        WHEN 'SA' THEN 'Sachkontenbuchung'
    END AS transaction_type
)
FROM clean_extract
