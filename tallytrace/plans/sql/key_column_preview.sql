SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY row_id))::INT AS line_no,
    kreditor, sachkonto, buchungsschluessel, soll_haben_kennz, betrag_hauswaehr, betrag,
    belegnummer, belegposition, transaktionsart, erfassungsuhrzeit, label
FROM ledger_lines
QUALIFY line_no <= 5
