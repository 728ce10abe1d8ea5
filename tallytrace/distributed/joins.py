"""Helpers for skewed joins, range joins and joins with high fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from tallytrace.distributed.ordering import with_row_index
from tallytrace.distributed.scratch import is_materialized, materialize
from tallytrace.functions.keys import block_start

BUNDLE_SIZE = 32
COPIES_PER_CHUNK = 65536
LOOP_BROADCAST_FRACTION = 1 / 64


def estimate_size(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a full table scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame, fraction: float = 1.0) -> bool:
    """Whether the planner's size estimate is within a ``share`` of ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size(rows) <= threshold * fraction


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: str | None = None,
    in_loop: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per join key.

    The lookup is broadcast if it is small enough. Otherwise, every key with more rows than an average
    shuffle partition is salted. Finding these hot keys takes an extra pass over the key columns, unless
    the lookup has one row per key and its ``counts`` column holds that key's row count in ``rows``.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Every broadcast goes through the driver, so ``in_loop`` applies a much lower broadcast threshold.
    """
    fraction = LOOP_BROADCAST_FRACTION if in_loop else 1.0
    if not is_materialized(lookup) and not fits_broadcast(lookup, fraction):
        lookup = materialize(lookup)
    if fits_broadcast(lookup, fraction):
        return rows.join(broadcast(lookup), list(on), how)

    sizes = (
        lookup.select(*on, counts)
        if counts
        else materialize(rows.groupBy(*on).agg(F.count("*").alias("_size")))
    )
    hot_keys = broadcast(_find_hot_keys(sizes.toDF(*on, "_size"), on))
    shards = coalesce("_shards", lit(1))
    # A row stays in its input partition when a task is retried, so this salt is deterministic.
    salted = rows.join(hot_keys, list(on), "left").withColumn(
        "_salt", spark_partition_id() % shards
    )
    replicated = lookup.join(hot_keys, list(on), "left").withColumn(
        "_salt", explode(sequence(lit(0), shards - 1))
    )
    replicated = replicated.hint("merge") if in_loop else replicated
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(sizes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys that need multiple salt buckets; there are fewer such keys than shuffle partitions."""
    n_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = col("_size") / sizes.select(F.sum("_size")).scalar()
    return sizes.select(
        *on, ceil(fraction * n_partitions).cast("int").alias("_shards")
    ).where(col("_shards") > 1)


def band_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    start: str,
    time: str,
    width: int,
) -> DataFrame:
    """Range-join each left row to the right rows whose ``time`` is in ``[start, start + width]``.

    Time is bucketed into blocks of ``width``, so a match is always in the same block or the next.
    The block is added to the join key.
    """
    right_block = block_start(col(time), width)
    left_df = left.withColumn("_block", block_start(col(start), width))
    right_df = right.withColumn(
        "_block", explode(array(right_block, right_block - width))
    )
    return (
        left_df.join(right_df, [*on, "_block"])
        .where((col(time) - col(start)).between(0, width))
        .drop("_block")
    )


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, then drop that column.

    Large counts are split into chunks, which are repartitioned before being exploded.
    """
    count = col(copies)
    chunk_starts = sequence(lit(0), count - 1, lit(COPIES_PER_CHUNK))
    chunk_size = least(count - col("_start"), lit(COPIES_PER_CHUNK))
    return (
        rows.where(count > 0)
        .withColumn("_start", explode(chunk_starts))
        .transform(spread)
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(copies, "_start", "_copy")
    )


def bundle_rows(
    rows: DataFrame, key: Sequence[str], members: Sequence[str]
) -> DataFrame:
    """Pack each key's rows, sorted by ``members``, into arrays of at most ``BUNDLE_SIZE`` elements.

    Many-to-many joins operate on these bundles and explode the arrays only after ``spread``.
    This splits a hot key into evenly sized units of work and avoids shuffling the large output.
    """
    return (
        with_row_index(rows.select(*key, *members), [*key, *members])
        .groupBy(*key, block_start(col("position"), BUNDLE_SIZE).alias("_bundle"))
        .agg(collect_list(struct(*members)).alias("members"))
        .drop("_bundle")
    )


def spread(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition across all shuffle partitions, optionally ``by`` key, before a high fan-out operation.

    Adaptive query execution sizes tasks by their input and would coalesce a small input into one task.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )
