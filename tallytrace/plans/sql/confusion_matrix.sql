SELECT model_name,
    count(*) FILTER (NOT fraud AND NOT flagged) AS tn,
    count(*) FILTER (NOT fraud AND flagged) AS fp,
    count(*) FILTER (fraud AND NOT flagged) AS fn,
    count(*) FILTER (fraud AND flagged) AS tp,
    count(*) FILTER (fraud) AS total_fraud
FROM trials
GROUP BY model_name
