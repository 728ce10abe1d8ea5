"""Read CSV files of any size, name and column layout with Spark's CSV reader.

All files are read by column position in a single scan, with the header treated as a regular record. Quoted fields
may contain newlines, so files are not splittable and each is streamed by a single task.
"""

import re
from collections.abc import Sequence
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    when,
)

from tallytrace.distributed import filesystem
from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.distributed.filesystem import FileInfo
from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.scratch import materialize, new_scratch_path
from tallytrace.session import clone_session
from tallytrace.sources.landing import field_count

DEFAULT_WIDTH = 64

_DIALECT = {
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "record",
}
# Spark silently skips files whose names start with a dot or underscore, and can't open names containing a colon.
_UNREADABLE_NAME = re.compile(r"^[._]|:")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_MAX_BUFFER_SIZE = 1 << 20


def read_records(
    spark: SparkSession, files: Sequence[FileInfo], width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return the ``file_name``, zero-based ``record_no``, parsed ``fields`` and raw ``record`` text of each record.

    Records end in LF or CRLF. A leading byte-order mark and empty lines are skipped, and empty fields are null.
    The few files containing a record of ``width`` or more fields are reread with a wider schema.
    """
    scan_df, file_names_df = _scan(spark, files, width)
    records_df = materialize(scan_df, spark)
    agg_exprs = (
        F.min("place").alias("start"),
        count("*").alias("n"),
        F.max("n_fields").alias("widest"),
    )
    file_stats_df = materialize(
        records_df.groupBy("scanned").agg(*agg_exprs).join(file_names_df, "scanned")
    )
    indexed_df = (
        lookup_join(records_df, file_stats_df, ["scanned"], counts="n")
        .where(col("widest") < width)
        .select(
            "file_name",
            (col("place") - col("start")).alias("record_no"),
            "fields",
            "record",
        )
    )
    if overflow_widths := dict(
        file_stats_df.where(col("widest") >= width)
        .select("file_name", "widest")
        .collect()
    ):
        files_to_reread = [file for file in files if file.name in overflow_widths]
        return indexed_df.union(
            read_records(spark, files_to_reread, max(overflow_widths.values()) + 1)
        )
    return indexed_df


def compute_file_shapes(spark: SparkSession, files: Sequence[FileInfo]) -> DataFrame:
    """Count header columns (``n_cols``) and data rows (``n_rows``) per non-empty file without materializing records."""
    scan_df, file_names_df = _scan(spark, files, width=2)
    agg_exprs = (
        (count("*") - 1).alias("n_rows"),
        min_by("n_fields", "place").alias("n_cols"),
    )
    return file_names_df.join(
        scan_df.groupBy("scanned").agg(*agg_exprs), "scanned"
    ).select("n_rows", "n_cols", "file_name")


def _scan(
    spark: SparkSession, files: Sequence[FileInfo], width: int
) -> tuple[DataFrame, DataFrame]:
    """Return records tagged with their ``scanned`` file name, and a lookup table to the original ``file_name``.

    Spark only exposes the raw text of records that don't have exactly ``width`` fields. That text is needed to
    distinguish an empty last field from a missing one, and to detect unclosed quotes.
    """
    unreadable_files = [file for file in files if _UNREADABLE_NAME.search(file.name)]
    staged_paths = dict(
        zip(
            unreadable_files,
            run_concurrently(
                spark,
                [partial(_copy_to_scratch, spark, file) for file in unreadable_files],
            ),
        )
    )
    paths = [staged_paths.get(file, file.path) for file in files]
    file_names = {
        "scanned": [path.rpartition("/")[2] for path in paths],
        "file_name": [file.name for file in files],
    }
    columns = [f"field_{index}" for index in range(width)]
    schema = ", ".join(f"{name} string" for name in (*columns, "record"))
    raw_df = (
        _build_reader(spark, files)
        .schema(schema)
        .csv(list(map(filesystem.literal, paths)))
    )

    record = col("record")
    fields = col("fields")
    n_fields = col("n_fields")
    last_field = get(fields, n_fields - 1)
    # Lines are split on LF, so CRLF endings leave a trailing CR on an unquoted last field.
    has_trailing_cr = (
        last_field.endswith("\r")
        & ~record.endswith(last_field)
        & ~record.endswith('\r"')
    )
    last_field = when(
        has_trailing_cr, nullif(left(last_field, length(last_field) - 1), lit(""))
    ).otherwise(last_field)
    is_blank = (record == "") | (
        (record == _BYTE_ORDER_MARK) & ~col(columns[0]).startswith(_BYTE_ORDER_MARK)
    )
    records_df = (
        raw_df.where(~is_blank.eqNullSafe(True))
        .select(
            # Spark percent-encodes the file name. Escape plus signs so they aren't decoded as spaces.
            expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS scanned"),
            monotonically_increasing_id().alias("place"),
            coalesce(field_count(record), lit(width)).alias("n_fields"),
            array(*columns).alias("fields"),
            record,
        )
        .withColumn(
            "fields", concat(F.slice(fields, 1, n_fields - 1), array(last_field))
        )
    )
    return records_df, spark.createDataFrame(
        pa.table(file_names, pa.schema(dict.fromkeys(file_names, pa.string())))
    )


def _build_reader(spark: SparkSession, files: Sequence[FileInfo]) -> DataFrameReader:
    """Build a CSV reader with low per-file overhead.

    By default, Spark launches a listing task per file, assumes a 4 MB open cost per file when planning scan
    partitions, and allocates a buffer of a million characters for each file.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    buffer_size = min(
        max((file.size for file in files), default=0) + 1024, _MAX_BUFFER_SIZE
    )
    return clone_session(spark, settings).read.options(
        **_DIALECT, inputBufferSize=buffer_size
    )


def _copy_to_scratch(spark: SparkSession, file: FileInfo) -> str:
    """Copy the file to scratch storage under a name Spark can read, and return the new path."""
    filesystem.copy_file(
        spark, file.path, staged_path := f"{new_scratch_path(spark)}/{uuid4().hex}.csv"
    )
    return staged_path
