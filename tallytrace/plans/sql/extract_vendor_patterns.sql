-- Throughout, read translated_extract for clean_lines.
SELECT doc_id,
    coalesce(cycle_count, 0) AS cycle_count,
    coalesce(min_cycle_duration, 0) AS min_cycle_duration,
    coalesce(max_cycle_amount, 0) AS max_cycle_amount,
    coalesce(lapping_pair_count, 0) AS lapping_pair_count,
    coalesce(lapping_min_diff_ratio, 1) AS lapping_min_diff_ratio,
    coalesce(lapping_min_time_gap, 0) AS lapping_min_time_gap,
    coalesce(lapping_score, 0) AS lapping_score
FROM cycle_features
FULL JOIN lapping_features USING (doc_id)
