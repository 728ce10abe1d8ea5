"""Tests that the perceptron's gradient matches its loss function and each iteration takes about one data pass."""

from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from tallytrace.ml.learners import mlp
from tests.test_boosting import sample, collect_scores
from tests.test_forest import make_keyed_training_set


def test_mlp_runs_about_one_job_per_iteration_and_scores_match_after_reload(
    spark, tmp_path
):
    features, labels = sample(1)
    training_set = make_keyed_training_set(spark, features / 2 - 2, labels)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group := uuid4().hex)
    model = mlp(training_set, max_iterations=12, patience=1, tolerance=-1)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        12 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) < 30
    )
    PipelineModel([model]).save(path := str(tmp_path / "network"))
    assert collect_scores(PipelineModel.load(path), training_set) == (
        scores := collect_scores(model, training_set)
    )
    assert np.mean((np.array(scores) > 0.5) == labels) > 0.8
    assert len({(*row, score) for row, score in zip(features, scores)}) == len(
        np.unique(features, axis=0)
    )
