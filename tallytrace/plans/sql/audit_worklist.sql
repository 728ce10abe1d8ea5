SELECT doc_id, d.source_file, d."timestamp", d.total_amount,
    list_where(
        ['amount', 'chain', 'circular', 'density', 'lapping'],
        [amount_anomaly_score > 3, chain_count > 0, cycle_count > 0, density_1min >= 15, lapping_pair_count > 0]
    ) AS findings,
    len(findings)::INT AS n_findings
FROM build_feature_table
JOIN document_nodes AS d USING (doc_id)
WHERE n_findings > 0
