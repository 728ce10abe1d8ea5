"""Ranks, running totals and sliding windows over groups of any size.

``Window.partitionBy(group)`` sends a whole group to one task. These functions partition the sort order
into ranges or blocks instead, so even the largest group is distributed across tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from tallytrace.distributed.scratch import materialize
from tallytrace.functions.keys import block_start

Order = Sequence[Column | str]
WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]

BLOCK_WIDTH = 4096


def sort_evenly(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally, breaking ties by input partition so that duplicate keys don't skew one range partition."""
    return df.orderBy(*order_by, spark_partition_id())


def with_row_index(df: DataFrame, order_by: Order, name: str = "position") -> DataFrame:
    """Add a global 0-based row index sorted by ``order_by``, which must have no ties between distinct rows.

    Rows are range-partitioned and numbered within each partition. They are then materialized, because
    range bounds are sampled and would differ between evaluations. One count per partition is collected.
    """
    id_cols = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    indexed_df = materialize(sort_evenly(df, order_by).withColumns(id_cols))
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start_indices = accumulate((size for _, _, size in partition_stats), initial=0)
    for (partition_id, first_id, _), start_index in zip(partition_stats, start_indices):
        offsets[partition_id] = start_index - first_id
    return indexed_df.withColumn(name, col("_id") + lit(offsets)[col("_range")]).drop(
        "_range", "_id"
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums within each group, including the current row.

    ``totals`` maps each output column to the column it sums; ``<name>_overall`` holds the group total.
    Group keys must not be null. Each result is the running sum within the row's range partition plus
    the subtotals of the group's earlier ranges. A group has at most one range per shuffle partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(source).alias(name) for name, source in totals.items()))
        .withColumns(
            {f"{name}_overall": F.sum(name).over(group_window) for name in totals}
        )
        .withColumns(
            {
                name: F.sum(name).over(group_window.orderBy("_range")) - col(name)
                for name in totals
            }
        )
    )
    return (
        partitioned_df.join(offsets_df, range_keys)
        .withColumns(
            {
                name: col(name) + F.sum(source).over(running_window)
                for name, source in totals.items()
            }
        )
        .drop("_range")
    )


def apply_window_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    axis: str,
    window_fn: WindowStep,
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns whose frames extend at most ``before`` back and ``after`` ahead along ``axis``.

    ``axis`` is an integer column that is unique within a group, such as a row index. It is split into
    blocks, and rows near a boundary are replicated to the adjacent block that needs them. ``window_fn``
    receives the DataFrame and a window spec ordered by ``axis``, and adds the columns.
    """
    width = max(BLOCK_WIDTH, before + after)
    position = col(axis)
    blocks = sequence(
        block_start(position - after, width),
        block_start(position + before, width),
        lit(width),
    )
    return (
        df.withColumn("_block", explode(blocks))
        .transform(window_fn, Window.partitionBy(*keys, "_block").orderBy(axis))
        .where(col("_block") == block_start(position, width))
        .drop("_block")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, name: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in the column ``name``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit to each
    input partition before the shuffle, so no single task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).where(col(name) <= limit)


def top_n_overall(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, with a 1-based ``rank`` as the first column."""
    return rank_small_table(df.orderBy(*order_by).limit(limit), order_by)


def rank_small_table(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort a table of bounded size in ascending order and prepend a 1-based ``rank`` column."""
    entry = struct(struct(*order_by).alias("key"), struct(*df.columns).alias("row"))
    return (
        df.agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries.row").alias("place", "row"))
        .select((col("place") + 1).alias("rank"), "row.*")
    )
