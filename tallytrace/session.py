"""SparkSession creation and configuration helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

# These settings only affect performance, memory usage and display, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Ledger rows expand to about 20x their on-disk size during a sort, so default-sized partitions would spill.
TASK_BYTES = 16 << 20
_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("tallytrace").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with runtime config overrides that don't affect queries in other threads."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_small_tasks(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session with scan and shuffle partitions of about ``TASK_BYTES`` for the given on-disk input size.

    Larger inputs get more partitions rather than larger ones. Settings that already give smaller partitions are kept.
    """
    if input_bytes <= TASK_BYTES:
        return spark
    settings = {
        key: min(_parse_bytes(spark.conf.get(key)), TASK_BYTES)
        for key in _TASK_SIZE_KEYS
    }
    partitions_key = "spark.sql.shuffle.partitions"
    settings[partitions_key] = max(
        int(spark.conf.get(partitions_key)), ceil(input_bytes / TASK_BYTES)
    )
    # Let AQE use a shuffled hash join when the build side's partitions fit, to avoid sorting the larger side.
    settings["spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"] = TASK_BYTES
    return clone_session(spark, {key: str(value) for key, value in settings.items()})


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
