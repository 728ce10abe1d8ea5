WITH outcomes AS (
    SELECT model_name, threshold,
        count(*) FILTER (fraud AND score >= threshold) AS tp, count(*) FILTER (NOT fraud AND score >= threshold) AS fp,
        count(*) FILTER (fraud AND score < threshold) AS fn, count(*) FILTER (NOT fraud AND score < threshold) AS tn
    FROM trials JOIN (SELECT DISTINCT model_name, score AS threshold FROM trials) USING (model_name)
    WHERE threshold IS NOT NULL GROUP BY model_name, threshold
)
SELECT *, tp / (tp + fp) AS "precision", tp / greatest(tp + fn, 1) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1
FROM outcomes QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
