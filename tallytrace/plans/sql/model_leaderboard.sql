SELECT (row_number() OVER (ORDER BY max(mean) FILTER (metric = 'f1') DESC, model_name))::INT AS rank,
    regexp_replace(model_name, '^[^_]*_', '') AS model,
    max(shown) FILTER (metric = 'accuracy') AS accuracy,
    max(shown) FILTER (metric = 'precision') AS "precision",
    max(shown) FILTER (metric = 'recall') AS recall,
    max(shown) FILTER (metric = 'f1') AS f1,
    max(shown) FILTER (metric = 'auc_roc') AS auc_roc,
    max(shown) FILTER (metric = 'avg_precision') AS avg_precision,
    tp || '/' || total_fraud AS fraud_caught,
    fp AS false_alarms
FROM (SELECT *, round(mean::DECIMAL(18, 10), 4) || ' ± ' || round(std::DECIMAL(18, 10), 4) AS shown FROM fold_summary)
JOIN confusion_matrix USING (model_name)
GROUP BY model_name, tp, total_fraud, fp
