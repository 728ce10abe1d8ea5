-- In cycle_features, read shortest_circular_payments for circular_payments.
-- In lapping_features, read closest_lapping_pairs for lapping_pairs.
-- In chain_features, read longest_rapid_chains for rapid_chains.
SELECT doc_id,
    coalesce(cycle_count, 0) AS cycle_count,
    coalesce(min_cycle_duration, 0) AS min_cycle_duration,
    coalesce(max_cycle_amount, 0) AS max_cycle_amount,
    coalesce(lapping_pair_count, 0) AS lapping_pair_count,
    coalesce(lapping_min_diff_ratio, 1) AS lapping_min_diff_ratio,
    coalesce(lapping_min_time_gap, 0) AS lapping_min_time_gap,
    coalesce(lapping_score, 0) AS lapping_score,
    coalesce(max_chain_length, 0) AS max_chain_length,
    coalesce(chain_count, 0) AS chain_count,
    coalesce(min_chain_seconds, 0) AS min_chain_seconds
FROM cycle_features
FULL JOIN lapping_features USING (doc_id)
FULL JOIN chain_features USING (doc_id)
