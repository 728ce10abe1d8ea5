"""Jobs that evaluate models from a log of their held-out predictions. The log is deduplicated on read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, split

from tallytrace.distributed.scratch import materialize
from tallytrace.ml import metrics
from tallytrace.plans.inputs import output_folder
from tallytrace.sources.csv_files import write_csv
from tallytrace.sources.tables import read_table


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each model and fold."""
    return metrics.classification_metrics(_read_predictions(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each model and fold."""
    return metrics.ranking_metrics(_read_predictions(spark, data_dir))


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and dispersion of each model's six metrics across folds."""
    return metrics.fold_summary(_read_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's true positives, false negatives, false positives and true negatives across all folds."""
    return metrics.confusion_matrix(_read_predictions(spark, data_dir))


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the models by mean F1 and write the comparison table for an audit report.

    Logged model names have a numeric prefix, as in ``2_Single_Tree``, which is stripped in the output.
    """
    model_name = element_at(split("model", "_", 2), -1)
    table = metrics.leaderboard(
        metrics.compare_models(_read_predictions(spark, data_dir))
    ).withColumn("model", model_name)
    table = materialize(table)
    write_csv(
        table, output_folder(spark, output_dir, "model_leaderboard"), "leaderboard"
    )
    return table


def choose_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert threshold that maximises each model's F1, and report the results at that threshold."""
    return metrics.best_thresholds(_read_predictions(spark, data_dir))


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_scores").distinct()
