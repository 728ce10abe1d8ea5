"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tallytrace.distributed import joins, ordering
from tallytrace.ml import neighbours
from tallytrace.operators import lapping, network
from tallytrace.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use an unusual UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_data(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths: disable auto-broadcast joins and partition coalescing, and lower size limits."""
    for module, name, size in [
        (ordering, "BLOCK_WIDTH", 3),
        (joins, "BUNDLE_SIZE", 3),
        (joins, "COPIES_PER_CHUNK", 2),
        (lapping, "POSTINGS_PER_TASK", 12),
        (network, "LINKS_PER_SHARD", 5),
        (neighbours, "POINTS_PER_CELL", 16),
        (neighbours, "ROWS_PER_TASK", 20),
    ]:
        monkeypatch.setattr(module, name, size)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
