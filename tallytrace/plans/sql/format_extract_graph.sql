-- Throughout, read clean_extract for clean_lines.
SELECT * EXCLUDE (n_fraud) FROM format_ledger_graph
