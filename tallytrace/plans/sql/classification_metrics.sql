SELECT model_name, fold, count(*) AS n,
    count(*) FILTER (fraud) AS n_fraud,
    count(*) FILTER (fraud AND flagged) AS fraud_caught,
    count(*) FILTER (fraud = flagged) / n AS accuracy,
    coalesce(fraud_caught / nullif(count(*) FILTER (flagged), 0), 0) AS "precision",
    coalesce(fraud_caught / nullif(n_fraud, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM trials
GROUP BY model_name, fold
