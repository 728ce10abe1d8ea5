"""Shared helpers for corpus operators: document representation and text kernel execution."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tallytrace.distributed.scratch import materialize
from tallytrace.llm.kernels.ragged import split_into_blocks
from tallytrace.session import session_settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a kernel's working arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 17
_TASK_BYTES = 4 << 20

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Kernel = Callable[[pa.Array], pa.Array]


def text_bytes(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def apply_text_kernel(
    text: Column | str,
    return_type: str,
    loader: Callable[[], Kernel],
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute one value per text with a kernel that is loaded once per task and applied to blocks of whole texts."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = loader()
        for texts in batches:
            yield from map(kernel, split_into_blocks(texts, block_bytes))

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each filter on its result.
    return process_batches.asNondeterministic()(text_bytes(text))


def document_key() -> Column:
    """Build a key that identifies documents and sorts them by ``doc_id`` (nulls last), then by text hash."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def pack_documents(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each document in a ``row`` struct to avoid name collisions with the added ``columns``."""
    return documents.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_documents(df: DataFrame, **columns: Column) -> DataFrame:
    """Reverse ``pack_documents``. The given ``columns`` replace those with the same name, or are appended."""
    names = df.schema["row"].dataType.names
    document_columns = [
        columns.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return df.select(
        *document_columns, *(column.alias(name) for name, column in columns.items())
    )


def store(df: DataFrame, expands: bool = False) -> DataFrame:
    """Materialize ``df`` in the shared directory and clean up its shuffle files immediately.

    Unless the step ``expands`` its input, it is coalesced based on input size to limit the number of tasks and
    output files. A materialized table is broadcast in a join only if its actual size is small enough.
    """
    spark = df.sparkSession
    if not expands:
        df = df.coalesce(
            min(
                spark.sparkContext.defaultParallelism
                + _estimate_input_bytes(df) // _TASK_BYTES,
                1 << 30,
            )
        )
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the planner's size estimates for the sources of ``df``. A source of unknown size gets a huge estimate."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of tokenizer file ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` env var."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(directory, name)
