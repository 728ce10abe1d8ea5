"""Tests for random forest splits against a brute-force search, and for the cost of training passes."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tallytrace.kernels import trees
from tallytrace.ml.learners import random_forest
from tallytrace.ml.matrix import Scaling
from tallytrace.ml.training_set import TrainingSet
from tests.test_boosting import make_training_set, sample


def make_keyed_training_set(spark, features, labels, n_partitions=2):
    base_set = make_training_set(spark, features, labels, n_partitions)
    ones = (1.0,) * features.shape[1]
    keyed_df = base_set.rows.withColumn("row_key", xxhash64("doc_id"))
    return TrainingSet(
        keyed_df, Scaling(ones, ones), base_set.n_clean, base_set.n_fraud, seed=42
    )


def test_random_forest_uses_full_size_hyperparameters():
    assert (random_forest.n_trees, random_forest.depth, random_forest.min_rows) == (
        200,
        15,
        3,
    )
