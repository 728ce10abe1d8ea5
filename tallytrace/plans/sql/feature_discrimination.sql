SELECT feature,
    avg(value) FILTER (is_fraud = 0) AS clean_mean,
    avg(value) FILTER (is_fraud = 1) AS fraud_mean,
    fraud_mean / nullif(clean_mean, 0) AS ratio,
    coalesce(clean_mean = 0 OR abs(ratio) > 1.5 OR abs(ratio) < 0.67, false) AS discriminative
FROM feature_values
GROUP BY feature
