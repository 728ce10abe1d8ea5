-- The extracted lines with the rest of their header's key.
SELECT belnr AS belegnummer, buzei AS belegposition, lifnr AS kreditor,
    coalesce(hkont, 'UNKNOWN') AS sachkonto, coalesce(matnr, 'UNKNOWN') AS material,
    dmbtr AS betrag_hauswaehr, shkzg AS soll_haben_kennz, blart AS transaktionsart, ktosl AS buchungsschluessel,
    cpudt || ' ' || cputm AS erfassungsuhrzeit,
    'NonFraud' AS label, 0 AS is_fraud, 'sap_ides_1.csv' AS source_file, mandt, bukrs, gjahr
FROM bkpf
JOIN bseg USING (mandt, bukrs, belnr, gjahr)
WHERE lifnr <> ''
