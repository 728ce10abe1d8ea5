SELECT count(*) AS n_lines,
    count(vendor_id) AS n_with_vendor,
    100 * n_with_vendor / nullif(n_lines, 0) AS vendor_pct,
    n_lines - count(amount) AS n_null_amounts,
    n_lines - count(datetime) AS n_null_datetimes,
    count(DISTINCT line_item_id) AS n_line_ids,
    n_lines - n_line_ids AS n_duplicate_ids
FROM clean_lines
