"""Tests for boosted trees and stumps: reference implementations and Spark jobs saved by shared training passes."""

from itertools import product
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from tallytrace.ml.adaboost import AdaBoost
from tallytrace.ml.boosting import GradientBoosting
from tallytrace.ml.matrix import Scaling
from tallytrace.ml.training_set import TrainingSet
from tests.ledgers import as_matrix

SPLITS = list(product(range(3), range(7)))


def sample(seed):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 8, size=(600, 3)).astype(float)
    return features, features[:, 0] + features[:, 1] % 3 + rng.normal(size=600) > 6


def make_training_set(spark, features, labels, n_partitions=5):
    columns = (
        F.col("is_fraud").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    df = (
        as_matrix(spark, features, labels)
        .repartition(n_partitions)
        .select("doc_id", *columns)
    )
    return TrainingSet(
        df, Scaling((), ()), int((~labels).sum()), int(labels.sum()), seed=0
    )


def collect_scores(model, training_set):
    scored_df = model.transform(training_set.rows).select(
        "doc_id", vector_to_array("probability")[1]
    )
    return [score for _, score in sorted(scored_df.collect())]


def reference_boosting_margins(features, labels, params):
    """Return the final margins. With overlap, each level uses margins that lag by one tree per remaining level."""
    margins = [np.zeros(len(labels))]
    weights = np.where(labels, params.fraud_weight, 1)
    for tree_idx in range(params.n_trees):
        leaves = [np.ones(len(labels), bool)]
        for remaining_levels in reversed(range(params.depth)):
            probs = 1 / (
                1
                + np.exp(-margins[max(tree_idx - remaining_levels * params.overlap, 0)])
            )
            gradients, hessians = weights * (labels - probs), weights * probs * (
                1 - probs
            )
            leaves = [
                child
                for leaf in leaves
                for child in find_best_split(features, leaf, gradients, hessians)
            ]
        updates = sum(
            leaf * gradients[leaf].sum() / (hessians[leaf].sum() + 1) for leaf in leaves
        )
        margins.append(margins[-1] + params.rate * updates)
    return margins[-1]


def find_best_split(features, leaf, gradients, hessians):
    candidates = [
        [leaf & (features[:, col] <= value), leaf & (features[:, col] > value)]
        for col, value in SPLITS
    ]
    valid_splits = [
        [leaf],
        *(
            split
            for split in candidates
            if all(hessians[mask].sum() >= 1 for mask in split)
        ),
    ]
    return max(
        valid_splits,
        key=lambda split: sum(
            gradients[m].sum() ** 2 / (hessians[m].sum() + 1) for m in split
        ),
    )


def test_trees_are_bitwise_identical_across_partition_counts(spark):
    jobs = [
        (GradientBoosting(6, 4), make_training_set(spark, *sample(1), n_partitions))
        for n_partitions in (1, 13)
    ]
    (_, model_a), (_, model_b) = GradientBoosting.fit_together(jobs)
    assert all(
        model_a.getOrDefault(param.name) == model_b.getOrDefault(param.name)
        for param in model_a.params
    )


def test_fitting_folds_together_gives_same_stumps_with_one_job_per_stump(spark):
    folds = [make_training_set(spark, *sample(seed)) for seed in range(5)]

    def fit(n_folds, n_stumps):
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := uuid4().hex
        )
        models = dict(
            AdaBoost.fit_together(
                [(AdaBoost(n_stumps), fold) for fold in folds[:n_folds]]
            )
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return models[0].getOrDefault("stumps"), len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )

    (single_stumps, single_job_count), (shared_stumps, shared_job_count) = fit(
        1, 9
    ), fit(5, 9)
    assert single_stumps == shared_stumps
    assert single_job_count - fit(1, 1)[1] == shared_job_count - fit(5, 1)[1] == 8


@pytest.mark.parametrize("learner", [AdaBoost(3), GradientBoosting(3, 2)])
def test_constant_features_predict_probability_of_one_half(spark, learner):
    training_set = make_training_set(spark, np.ones((10, 2)), np.arange(10) < 5)
    assert collect_scores(learner(training_set), training_set) == [0.5] * 10
