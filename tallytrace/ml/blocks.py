"""Storage for training rows packed into blocks, partitioned for hundreds of passes."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallytrace.distributed.scratch import materialize, release
from tallytrace.session import clone_session

ROWS_PER_TASK = 2_000_000

_BLOCKS_PER_BATCH = "2"
_SETTINGS = {
    # Each pass produces a small result regardless of input size, so AQE would only add overhead.
    "spark.sql.adaptive.enabled": "false",
    # Each written file is read by exactly one task.
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
    # Blocks are large, so a batch of the default size would hold an entire partition.
    "spark.sql.execution.arrow.maxRecordsPerBatch": _BLOCKS_PER_BATCH,
    "spark.sql.inMemoryColumnarStorage.batchSize": _BLOCKS_PER_BATCH,
    "spark.sql.parquet.columnarReaderBatchSize": _BLOCKS_PER_BATCH,
}


def store_blocks(
    blocks: DataFrame, n_rows: int, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Materialize blocks totalling ``n_rows`` rows in even partitions whose count is a multiple of the core count."""
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * max(ceil(n_rows / (n_cores * ROWS_PER_TASK)), 1)
    spark_conf = _SETTINGS | {"spark.sql.shuffle.partitions": str(ceil(n_tasks / 4))}
    # Range partitioning scans its input twice, and repacking costs far more than materializing the blocks first.
    staged_blocks = materialize(blocks, clone_session(blocks.sparkSession, spark_conf))
    try:
        return materialize(
            staged_blocks.repartitionByRange(
                n_tasks, *order_by, monotonically_increasing_id()
            )
        )
    finally:
        release(staged_blocks)
