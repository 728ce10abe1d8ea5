"""Streaming file sources that read Parquet files as they arrive in an inbox directory."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, spark_partition_id

from tallytrace.distributed import filesystem
from tallytrace.distributed.scratch import materialize, scratch_scope
from tallytrace.sources.tables import SCHEMAS, read_table, table_path


def read_inbox(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the files that arrive in ``folder``, oldest first, with the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


@contextmanager
def new_files_of(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> Iterator[DataFrame]:
    """Yield the rows of the table's files that were added or modified since this context last exited successfully."""
    manifest_path, df = f"{folder}/taken/{table}.txt", read_table(
        spark, data_dir, table
    )
    files = {
        repr(file): file
        for path in df.inputFiles()
        for file in filesystem.list_files(spark, unquote(path))
    }
    if (
        processed_files := files.keys()
        & (filesystem.read_text(spark, manifest_path) or "").splitlines()
    ):
        new_paths = [
            filesystem.literal(files[key].path)
            for key in files.keys() - processed_files
        ]
        reader = spark.read.schema(df.schema).option(
            "basePath", table_path(spark, data_dir, table)
        )
        df = reader.parquet(*new_paths) if new_paths else df.limit(0)
    yield df
    filesystem.write_text(spark, manifest_path, "\n".join(files))


def filter_new_rows(df: DataFrame, history: DataFrame) -> DataFrame:
    """Return the rows whose ``row_id`` is not in ``history``, which is only scanned within the ID range of ``df``."""
    min_id, max_id = df.agg(F.min("row_id"), F.max("row_id")).first()
    return df.join(
        history.where(col("row_id").between(min_id, max_id)), "row_id", "left_anti"
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival: Column,
    folder: str,
    n_batches: int = 3,
) -> DataFrame:
    """Stream an entire stored table, ordered by the integer column ``arrival``, to backfill a job.

    Rows not yet in the inbox under ``folder`` are copied there in ``n_batches`` equal-width ranges of ``arrival``.
    A rerun therefore receives only new rows and those left unprocessed by an interruption.
    """
    inbox = f"{folder}/inbox/{table}"
    df = read_table(spark, data_dir, table)
    n_files = max(len(df.inputFiles()), spark.sparkContext.defaultParallelism)
    with scratch_scope(), new_files_of(spark, data_dir, table, folder) as incoming:
        if filesystem.entries(spark, inbox):
            existing = spark.read.schema(df.schema).parquet(f"{inbox}/*")
            df = materialize(
                filter_new_rows(incoming, existing)
                if "row_id" in df.columns
                else df.exceptAll(existing)
            )
        min_arrival, max_arrival = df.agg(F.min(arrival), F.max(arrival)).first()
        steps = range(n_batches + 1) if min_arrival is not None else ()
        bounds = sorted(
            {
                min_arrival + (max_arrival + 1 - min_arrival) * step // n_batches
                for step in steps
            }
        )
        batch_filters = [
            arrival.between(start, stop - 1) for start, stop in pairwise(bounds)
        ]
        # Each batch has a fixed file count. A range spanning exactly that many partitions is copied without a shuffle.
        partition_counts = _count_matching_partitions(df, batch_filters)
        if 2 * max(partition_counts, default=0) > spark.sparkContext.defaultParallelism:
            n_files = max(partition_counts)
        for batch, n_partitions in zip(map(df.where, batch_filters), partition_counts):
            (
                batch if n_partitions == n_files else batch.repartition(n_files)
            ).write.parquet(f"{inbox}/{uuid4().hex}")
    return read_inbox(spark, f"{inbox}/*", table, n_files)


def _count_matching_partitions(
    df: DataFrame, conditions: Sequence[Column]
) -> Sequence[int]:
    """For each condition, count the partitions that contain a matching row."""
    if not conditions:
        return []
    matches = df.groupBy(spark_partition_id().alias("split")).agg(
        array(*map(bool_or, conditions)).alias("meets")
    )
    return matches.agg(
        *(count_if(col("meets")[index]) for index in range(len(conditions)))
    ).first()
