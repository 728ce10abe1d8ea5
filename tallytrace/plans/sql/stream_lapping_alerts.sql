SELECT *, count(*) AS n_matches FROM lapping_pairs GROUP BY ALL
