WITH each_fraud AS (
    SELECT model_name, fold,
        avg((sign(f.score - other.score) + 1) / 2) FILTER (NOT other.fraud) AS clean_outranked,
        avg(other.fraud::INT) FILTER (other.score >= f.score) AS precision_here
    FROM trials AS f
    JOIN trials AS other USING (model_name, fold)
    WHERE f.fraud
    GROUP BY model_name, fold, f.doc_id
)
SELECT model_name, fold, n_scored,
    coalesce(avg(clean_outranked), 0) AS auc_roc, coalesce(avg(precision_here), 0) AS avg_precision
FROM (SELECT model_name, fold, count(score) AS n_scored FROM trials GROUP BY ALL)
LEFT JOIN each_fraud USING (model_name, fold)
GROUP BY ALL
