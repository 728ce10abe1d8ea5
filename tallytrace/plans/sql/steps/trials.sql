-- The logged predictions without their repeats.
SELECT DISTINCT doc_id, model_name, fold, is_fraud = 1 AS fraud, prediction = 1 AS flagged,
    if(isnan(score), NULL, score) AS score
FROM trial_scores
