WITH posted AS (
    SELECT DISTINCT d.doc_id, d.source_file, epoch(d."timestamp")::BIGINT AS moment, d.total_amount,
        e.end_id AS vendor, l.gl_account_id AS account
    FROM document_nodes d JOIN entity_edges e USING (doc_id) JOIN clean_lines l USING (doc_id)
    WHERE e.end_label = 'Vendor' AND e.edge_type <> 'RELATED_TO'
), paths AS (
    SELECT a.source_file, a.vendor AS from_vendor, b.vendor AS to_vendor, a.doc_id AS first_doc,
        b.doc_id AS second_doc, b.total_amount, a.account, b.moment - a.moment AS gap,
        row_number() OVER (PARTITION BY a.vendor, b.vendor, b.doc_id) = 1 AS counts_total
    FROM posted a JOIN posted b ON a.source_file = b.source_file AND a.account = b.account
    WHERE b.moment - a.moment BETWEEN 1 AND 300 AND a.vendor <> b.vendor
)
SELECT source_file, from_vendor, to_vendor, count(DISTINCT (first_doc, second_doc)) AS n_links,
    list_sort(list(DISTINCT account)) AS accounts, min(gap) AS min_gap_seconds,
    (sum(total_amount) FILTER (counts_total))::DECIMAL(28, 2) AS amount_sum,
    count(*) OVER (PARTITION BY source_file, list_sort([from_vendor, to_vendor])) = 2 AS flows_back
FROM paths GROUP BY source_file, from_vendor, to_vendor
