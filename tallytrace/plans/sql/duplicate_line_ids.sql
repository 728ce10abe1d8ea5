SELECT line_item_id, count(*) AS n_lines,
    count(DISTINCT (
        doc_number, line_position, vendor_id, gl_account_id, material_id, posting_key, debit_credit,
        transaction_type, amount, "timestamp", label, cost_centre, gl_account_alt, amount_alt
    )) AS n_versions,
    min(row_id) AS first_row_id
FROM clean_lines
GROUP BY line_item_id
HAVING count(*) > 1
