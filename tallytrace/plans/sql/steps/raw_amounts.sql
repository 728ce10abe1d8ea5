-- The raw lines with their amount read as a decimal number.
SELECT *,
    CASE WHEN regexp_full_match(betrag_hauswaehr, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(TRY_CAST(trim(betrag_hauswaehr) AS DECIMAL(38, 20)) AS DECIMAL(18, 2)) END AS amount
FROM ledger_lines
