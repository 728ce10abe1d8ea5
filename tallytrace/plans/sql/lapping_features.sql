SELECT doc_id,
    count(*) AS lapping_pair_count,
    min(amount_diff_ratio) AS lapping_min_diff_ratio,
    min(time_gap) AS lapping_min_time_gap,
    count(*) / max(count(*)) OVER () * (1 - min(amount_diff_ratio)) * (1 - min(time_gap) / 300) AS lapping_score
FROM (SELECT *, unnest([doc1, doc2]) AS doc_id FROM lapping_pairs)
GROUP BY doc_id
