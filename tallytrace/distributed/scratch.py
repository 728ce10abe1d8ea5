"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, enables column
pruning downstream, and gives the optimizer accurate size statistics.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallytrace.distributed import filesystem

_SETUP_LOCK = threading.RLock()
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave that unset."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tallytrace-")
            )
    return configured_dir or sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for persistent output."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for temporary data, deleted when the application exits."""
    with _SETUP_LOCK:
        return f"{_get_scratch_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"


@cache
def _get_scratch_folder(spark: SparkSession, shared: str) -> str:
    folder = f"{shared}/scratch-{uuid4().hex}"
    filesystem.make_temporary_folder(spark, folder)
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back with ``spark`` (default: the input's session)."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _PATHS[table] = path
    _SCOPE.get([]).append(table)
    return table


def is_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows`` came from ``materialize`` and hasn't been released."""
    return rows in _PATHS


def release(*tables: DataFrame) -> None:
    """Delete tables created by ``materialize``, ignoring other DataFrames. Call only once nothing reads them."""
    for table in tables:
        if path := _PATHS.pop(table, None):
            filesystem.remove(table.sparkSession, path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release all tables materialized in this scope, except those passed to the yielded ``keep`` function."""
    parent_tables, scope_tables = _SCOPE.get([]), []

    def keep(table: DataFrame) -> DataFrame:
        scope_tables.remove(table)
        parent_tables.append(table)
        return table

    token = _SCOPE.set(scope_tables)
    try:
        yield keep
    finally:
        _SCOPE.reset(token)
        release(*scope_tables)
