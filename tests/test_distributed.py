"""Tests that skew-resistant operations match their standard Spark equivalents and spread hot keys across partitions."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    inline,
    lit,
    nullif,
    spark_partition_id,
)

from tallytrace.distributed import joins, ordering, scratch
from tallytrace.distributed.concurrency import run_concurrently
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which about half of the rows have key 0."""
    ids_df = spark.range(-200, 200, numPartitions=16)
    return ids_df.selectExpr(
        "id", "if(id % 2 = 0, 0, id % 7) AS key", "hash(id) % 5 AS value"
    )


def test_row_index_is_contiguous_across_partitions(rows):
    indexed_df = ordering.with_row_index(rows, ["key", desc("id")]).orderBy(
        "key", desc("id")
    )
    assert [row.position for row in indexed_df.collect()] == list(range(400))
    assert ordering.with_row_index(rows.where("id > 999"), ["id"]).collect() == []


def test_sort_spreads_duplicate_keys_across_partitions(rows):
    key_partitions = (
        ordering.sort_evenly(rows.select("key"), ["key"])
        .select("key", spark_partition_id())
        .collect()
    )
    assert key_partitions == sorted(key_partitions)
    assert (
        max(Counter(partition_id for _, partition_id in key_partitions).values()) <= 100
    )


def test_running_totals_match_standard_window(rows):
    window = Window.partitionBy("key")
    total = F.sum("value")
    expected = rows.select(
        "id",
        total.over(window.orderBy("id")).alias("sum"),
        total.over(window).alias("sum_overall"),
    )
    actual = ordering.with_running_totals(rows, ["key"], ["id"], {"sum": "value"})
    assert_same_rows(actual.select(*expected.columns), expected)


def test_blockwise_window_matches_standard_window(rows):
    def add_rolling_sum(df, window):
        return df.withColumn("nearby", F.sum("value").over(window.rangeBetween(-4, 9)))

    actual = ordering.apply_window_in_blocks(
        rows, ["key"], "id", add_rolling_sum, before=4, after=9
    )
    assert_same_rows(
        actual, add_rolling_sum(rows, Window.partitionBy("key").orderBy("id"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join(spark, rows, how):
    rows = rows.withColumn("key", nullif("key", lit(1)))
    dim_df = spark.createDataFrame(
        [(0, "hot"), (0, "twice"), (3, "cold"), (None, "null")],
        "key bigint, name string",
    )
    assert_same_rows(
        joins.lookup_join(rows, dim_df, ["key"], how), rows.join(dim_df, ["key"], how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, rows):
    joined_df = joins.lookup_join(rows, spark.range(-7, 7).toDF("key"), ["key"]).select(
        "key", spark_partition_id()
    )
    assert (
        max(
            Counter(
                partition_id for key, partition_id in joined_df.collect() if key == 0
            ).values()
        )
        <= 100
    )


def test_lookup_join_with_precomputed_counts_salts_without_materializing(
    rows, monkeypatch
):
    counts_df = scratch.materialize(rows.groupBy("key").count())
    monkeypatch.setattr(joins, "materialize", None)
    joined_df = joins.lookup_join(rows, counts_df, ["key"], counts="count")
    assert_same_rows(joined_df, rows.join(counts_df, "key"))
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == 0
            ).values()
        )
        <= 100
    )


def test_band_join_matches_range_join(rows):
    left_df = rows.selectExpr("key", "id AS start")
    right_df = rows.selectExpr("key", "id AS time")
    expected = left_df.join(right_df, "key").where("time - start BETWEEN 0 AND 14")
    assert_same_rows(
        joins.band_join(left_df, right_df, ["key"], "start", "time", 14), expected
    )


def test_repeat_rows_replicates_by_count_column(spark):
    repeated_df = joins.repeat_rows(
        spark.range(6).withColumn("copies", col("id")), "copies"
    )
    assert Counter(row.id for row in repeated_df.collect()) == {
        n: n for n in range(1, 6)
    }


def test_bundles_respect_size_limit_and_preserve_all_rows(rows):
    bundles_df = joins.bundle_rows(rows, ["key"], ["id", "value"])
    assert bundles_df.agg(F.max(array_size("members"))).first()[0] == joins.BUNDLE_SIZE
    assert_same_rows(
        bundles_df.select("key", inline("members")).select(*rows.columns), rows
    )


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = scratch.materialize(rows).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(fake_spark)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
