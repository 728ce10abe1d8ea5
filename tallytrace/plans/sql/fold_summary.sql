SELECT model_name, metric, count(*) AS n_folds, avg(value) AS mean, stddev_pop(value) AS std
FROM (
    SELECT model_name,
        unnest(['accuracy', 'precision', 'recall', 'f1', 'auc_roc', 'avg_precision']) AS metric,
        unnest([accuracy, "precision", recall, f1, auc_roc, avg_precision]) AS value
    FROM classification_metrics
    JOIN ranking_metrics USING (model_name, fold)
)
GROUP BY model_name, metric
