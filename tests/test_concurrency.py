"""Tests for running actions concurrently while more are still being generated."""

import time
from threading import Event

import pytest

from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.ml.boosting import GradientBoosting
from tallytrace.ml.models import TrainingJob, train_all
from tallytrace.sources.tables import SCHEMAS


def test_model_callback_does_not_block_shared_training_passes(spark):
    df = spark.createDataFrame(
        [(str(n), n % 2, [n + n % 2 * 50.0]) for n in range(20)],
        SCHEMAS["model_matrix"],
    )
    long_job_done, wait_results = Event(), []
    short_job = TrainingJob(
        df,
        GradientBoosting(1, 2),
        lambda _: wait_results.append(long_job_done.wait(120)),
    )
    train_all(
        [
            short_job,
            TrainingJob(df, GradientBoosting(4, 2), lambda _: long_job_done.set()),
        ]
    )
    assert wait_results == [True]


def test_failure_propagates_before_slow_generator_is_exhausted(spark):
    def fail():
        raise InterruptedError

    def generate_actions():
        for _ in range(500):
            yield fail
            time.sleep(0.02)

    pending = generate_actions()
    with pytest.raises(InterruptedError):
        run_concurrently(spark, pending)
    assert next(pending) is fail
