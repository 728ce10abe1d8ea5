"""Tests that materialized training blocks are partitioned to use all cores."""

from tallytrace.ml.blocks import ROWS_PER_TASK, store_blocks


def test_block_partitions_are_balanced_and_a_multiple_of_core_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    blocks_df = store_blocks(spark.range(40 * n_cores), n_cores * ROWS_PER_TASK + 1)
    sizes = [
        size
        for _, size in blocks_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert len(sizes) == 2 * n_cores and sum(sizes) == 40 * n_cores and max(sizes) <= 21


def test_store_blocks_evaluates_input_once(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    blocks_df = store_blocks(
        spark.range(100, numPartitions=3).mapInArrow(count_rows, "id long"), 100
    )
    assert sorted(row.id for row in blocks_df.collect()) == list(range(100))
    assert rows_processed.value == 100
