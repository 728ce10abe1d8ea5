"""Jobs that prepare training data, train fraud models and score documents.

When ``features`` is the path of a saved feature table, the job trains on that table instead of reading the ledger.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.distributed.ordering import with_row_index
from tallytrace.distributed.scratch import materialize
from tallytrace.ml import explanations, learners, metrics
from tallytrace.ml.learners import Learner
from tallytrace.ml.matrix import (
    Scaling,
    build_feature_matrix,
    feature_vector,
    with_folds,
)
from tallytrace.ml.models import FraudModel, build_importance_table, with_holdout
from tallytrace.ml.neighbours import nearest_neighbours
from tallytrace.ml.oversampling import oversample
from tallytrace.ml.validation import cross_validate
from tallytrace.operators.cleaning import fraud_subset
from tallytrace.operators.extract import clean_extract
from tallytrace.operators.features import compute_ledger_features
from tallytrace.operators.graph import DocumentGraph
from tallytrace.plans.formatting import document_nodes
from tallytrace.plans.injection import write_labelled_extract
from tallytrace.plans.inputs import (
    extract_graph,
    ledger_features,
    ledger_graph,
    ledger_matrix,
    ledger_postings,
    output_folder,
)
from tallytrace.sources.csv_files import write_csv

log = logging.getLogger(__name__)

IMPORTANCES = "feature_importance"


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into five shuffled folds, stratified by fraud label."""
    return with_folds(document_nodes(spark, data_dir).select("doc_id", "is_fraud"))


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes with SMOTE, interpolating between minority documents and their nearest neighbours."""
    return oversample(ledger_matrix(spark, data_dir)).drop("synthetic_no")


def approx_fraud_neighbours(
    spark: SparkSession, data_dir: str, slack: float = 0.1
) -> DataFrame:
    """Find three approximate nearest neighbours per fraud document, with distance tolerance ``slack``."""
    return nearest_neighbours(fraud_subset(ledger_matrix(spark, data_dir)), slack=slack)


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the model features and save the fitted scaler for reuse on other data."""
    matrix = ledger_matrix(spark, data_dir)
    scaler = Scaling.fit(matrix)
    scaler.save(spark, output_folder(spark, output_dir, "standard_scale"))
    return scaler.apply(matrix)


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Train the logistic regression baseline with the first fold held out, and score every document."""
    return _fit_and_score(
        ledger_matrix(spark, data_dir, features), learners.logistic_regression
    )


def fit_decision_tree(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Train a decision tree with the first fold held out, and score every document."""
    return _fit_and_score(
        ledger_matrix(spark, data_dir, features), learners.decision_tree
    )


def fit_random_forest(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Train a random forest with the first fold held out, and score every document."""
    return _fit_and_score(
        ledger_matrix(spark, data_dir, features), learners.random_forest
    )


def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees with the first fold held out, and score every document."""
    return _fit_and_score(
        ledger_matrix(spark, data_dir, features), learners.gradient_boosting
    )


def fit_cost_sensitive_boosting(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Train the primary model, penalizing false negatives, with the first fold held out, and score every document."""
    return _fit_and_score(
        ledger_matrix(spark, data_dir, features), learners.cost_sensitive_boosting
    )


def fit_balanced_boosting(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Train boosted trees using balanced class weights with the first fold held out, and score every document."""
    return _fit_and_score(
        ledger_matrix(spark, data_dir, features), learners.balanced_boosting
    )


def fit_adaboost(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Train AdaBoost decision stumps with the first fold held out, and score every document."""
    return _fit_and_score(ledger_matrix(spark, data_dir, features), learners.adaboost)


def fit_mlp(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Train a small multilayer perceptron with the first fold held out, and score every document."""
    return _fit_and_score(ledger_matrix(spark, data_dir, features), learners.mlp)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: str | None = None,
) -> DataFrame:
    """Refit the primary model on all documents and write the features ranked by importance."""
    feature_table = ledger_features(spark, data_dir, features)
    model = FraudModel.train(
        build_feature_matrix(*feature_table), learners.unweighted_boosting
    )
    return export_importances(
        spark,
        model,
        feature_table.features,
        output_folder(spark, output_dir, "feature_importance"),
    )


def export_importances(
    spark: SparkSession, model: FraudModel, names: Sequence[str], folder: str
) -> DataFrame:
    """Write all feature importances of a tree model to ``folder`` and log the top 15."""
    importances_df = write_csv(
        build_importance_table(spark, model.classifier, names), folder, IMPORTANCES
    )
    log.info(
        "Top features: %s",
        ", ".join(
            f"{row.feature} {row.importance:.4f}" for row in importances_df.head(15)
        ),
    )
    return importances_df


def explain_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and patterns that explain the score of each document flagged by the primary model.

    ``top_features`` lists up to five features with their values and log-odds contributions, largest
    first. ``patterns`` lists the detectors that flagged the document, with their evidence and the other
    documents in the match. ``held_out`` indicates whether the document was excluded from training.
    """
    features_df = compute_ledger_features(ledger_graph(spark, data_dir))
    matrix = with_holdout(build_feature_matrix(features_df))
    model = FraudModel.train(
        matrix.where("NOT held_out"), learners.cost_sensitive_boosting
    )
    alerts_df = model.score(matrix).where(col("prediction") == 1)
    flagged_df = materialize(
        alerts_df.join(matrix.select("doc_id", "features"), "doc_id")
    )
    flagged_features_df = features_df.join(
        flagged_df.select("doc_id"), "doc_id", "left_semi"
    )
    patterns_df = explanations.matched_patterns(
        materialize(flagged_features_df), ledger_postings(spark, data_dir)
    )
    return (
        flagged_df.join(explanations.top_features(model, flagged_df, matrix), "doc_id")
        .join(patterns_df, "doc_id")
        .select("doc_id", "is_fraud", "held_out", "score", "top_features", "patterns")
    )


def learn_injected_fraud(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject synthetic fraud into the unlabelled ledger, recompute features and cross-validate the primary model.

    Writes the labelled extract, its ground truth and the six metrics per fold; returns the predictions.
    Entry times are unchanged, so cycles are detectable by their inflated amounts and lapping is barely detectable.
    """
    folder = output_folder(spark, output_dir, "learn_injected_fraud")
    lines_df = clean_extract(write_labelled_extract(spark, data_dir, folder))
    matrix = build_feature_matrix(
        compute_ledger_features(DocumentGraph.from_lines(lines_df))
    )
    predictions_df = cross_validate(
        matrix, {"cost_sensitive_boosting": learners.cost_sensitive_boosting}
    )
    write_csv(metrics.fold_metrics(predictions_df), folder, "reports/fold_metrics")
    return predictions_df.drop("model_name")


def score_extract_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on the labelled ledger, save it, and rank the unlabelled ledger's documents by fraud score."""
    model_dir = f"{output_folder(spark, output_dir, 'score_extract_documents')}/model"
    _, features_df = run_concurrently(
        spark,
        [
            lambda: FraudModel.train(
                ledger_matrix(spark, data_dir), learners.unweighted_boosting
            ).save(spark, model_dir),
            lambda: compute_ledger_features(extract_graph(spark, data_dir)),
        ],
    )
    documents_df = features_df.select(
        "doc_id", "total_amount", feature_vector().alias("features")
    )
    scored_df = FraudModel.load(spark, model_dir).score(documents_df)
    ranked_df = with_row_index(
        materialize(scored_df), [desc("score"), "doc_id"], "rank"
    )
    return ranked_df.withColumn("rank", col("rank") + 1)


def _fit_and_score(matrix: DataFrame, learner: Learner) -> DataFrame:
    matrix = with_holdout(matrix)
    return FraudModel.train(matrix.where("NOT held_out"), learner).score(matrix)
