SELECT doc_id, is_fraud, list(scaled ORDER BY place) AS features
FROM (
    SELECT *,
        if(min(value) OVER f = max(value) OVER f, 0, (value - avg(value) OVER f) / stddev_pop(value) OVER f) AS scaled
    FROM feature_values
    WINDOW f AS (PARTITION BY feature)
)
GROUP BY doc_id, is_fraud
