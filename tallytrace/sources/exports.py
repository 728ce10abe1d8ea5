"""Ingest ledger exports (one CSV file per run, of any size and column layout) and their annotations."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from tallytrace.distributed.filesystem import FileInfo, list_files
from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.ordering import with_row_index
from tallytrace.distributed.scratch import materialize
from tallytrace.schema import LEDGER_FIELDS
from tallytrace.sources.csv_files import read_csv, write_csv
from tallytrace.sources.csv_folder import compute_file_shapes, read_records
from tallytrace.sources.landing import (
    DICTIONARY_FILE,
    EXPLANATION_COLUMNS,
    EXPLANATION_MARKER,
    select_named_fields,
    with_layout,
)
from tallytrace.sources.tables import SCHEMAS, write_table

QUARANTINED_TABLES = ("ledger_lines", "fraud_explanations")

_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "kind": pa.string(), "size_bytes": pa.int64()}
)


def kind_of(file: FileInfo) -> str:
    """Classify a file as ``dictionary``, ``explanation``, ``data`` or ``ignored`` by its name (case-sensitive)."""
    if file.name == DICTIONARY_FILE:
        return "dictionary"
    if not file.name.endswith(".csv"):
        return "ignored"
    return "explanation" if EXPLANATION_MARKER in file.name else "data"


def build_file_listing(spark: SparkSession, files: Sequence[FileInfo]) -> DataFrame:
    """Return the ``file_name``, ``kind`` and ``size_bytes`` of each file without opening it."""
    columns = [
        [file.name for file in files],
        list(map(kind_of, files)),
        [file.size for file in files],
    ]
    return spark.createDataFrame(pa.table(columns, schema=_LISTING_SCHEMA))


def catalog_files(spark: SparkSession, files: Sequence[FileInfo]) -> DataFrame:
    """Catalog files on disk like ``landing.catalog``, taking sizes from metadata and shapes from a single-pass scan."""
    csv_files = _filter_by_kind(files, "data", "explanation")
    file_stats_df = (
        build_file_listing(spark, csv_files)
        .join(compute_file_shapes(spark, csv_files), "file_name", "left")
        .fillna(0)
    )
    return file_stats_df.select(
        "file_name",
        "kind",
        (col("size_bytes") / 2**20).alias("size_mb"),
        "n_rows",
        "n_cols",
    )


def read_ledger_csv(
    spark: SparkSession, paths: Sequence[str], keep_broken: bool = False
) -> DataFrame:
    """Read raw lines from the ledger files in ``paths``, tagged with their source file and numbered in file order.

    Each path is a file or directory, and file names must be unique. Columns are resolved from each file's header,
    and missing columns are null. Malformed records (too many fields or an unclosed quote) are dropped. With
    ``keep_broken`` they are kept, and the output includes ``record_no`` and ``broken_record`` (null if valid).
    """
    lines_df = read_lines(
        spark, [file for path in paths for file in list_files(spark, path)]
    )
    return (
        lines_df
        if keep_broken
        else filter_valid_records(lines_df).drop("record_no", "broken_record")
    )


def read_lines(spark: SparkSession, files: Sequence[FileInfo]) -> DataFrame:
    """Read raw lines from the data files, including malformed ones, with ``record_no`` and ``broken_record``."""
    data_files = _filter_by_kind(files, "data")
    column_mapping = {field.header: field.raw for field in LEDGER_FIELDS}
    if len({file.name for file in data_files}) < len(data_files):
        raise ValueError(
            "Two ledger files have the same name, so their runs can't be told apart"
        )
    indexed_df = with_row_index(
        _read_by_header(spark, data_files, column_mapping),
        ["source_file", "record_no"],
        "row_id",
    )
    return indexed_df.select(
        "row_id", "source_file", *column_mapping.values(), "record_no", "broken_record"
    )


def store_lines(lines_df: DataFrame, folder: str) -> None:
    """Write the valid records from ``read_lines`` to ``ledger_lines`` and quarantine the malformed ones."""
    write_table(
        filter_valid_records(lines_df).withColumn("received_at", current_timestamp()),
        folder,
        "ledger_lines",
    )
    _write_quarantine(lines_df, folder, "ledger_lines")


def store_annotations(
    spark: SparkSession, files: Sequence[FileInfo], folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``column_information``, and ``fraud_explanations`` with its quarantine. Return both tables' records."""
    dictionary_df = read_records(
        spark, _filter_by_kind(files, "dictionary")
    ).withColumnRenamed("fields", "cells")
    explanations_df = _read_by_header(
        spark, _filter_by_kind(files, "explanation"), EXPLANATION_COLUMNS
    )
    write_table(
        dictionary_df.withColumnRenamed("record_no", "row_no"),
        folder,
        "column_information",
    )
    write_table(
        filter_valid_records(explanations_df).withColumnRenamed(
            "source_file", "expls_file"
        ),
        folder,
        "fraud_explanations",
    )
    _write_quarantine(explanations_df, folder, "fraud_explanations")
    return dictionary_df, filter_valid_records(explanations_df)


def read_quarantine(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the source file, record number and raw text of a table's quarantined records from ``folder``."""
    return read_csv(spark, folder, f"quarantine_{table_name}", SCHEMAS["quarantine"])


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Filter out malformed records."""
    return records_df.where(col("broken_record").isNull())


def _filter_by_kind(files: Sequence[FileInfo], *kinds: str) -> list[FileInfo]:
    return [file for file in files if kind_of(file) in kinds]


def _read_by_header(
    spark: SparkSession, files: Sequence[FileInfo], column_mapping: Mapping[str, str]
) -> DataFrame:
    records_df = read_records(spark, files)
    is_header = col("record_no") == 0
    layouts_df = with_layout(
        records_df.where(is_header), col("fields"), column_mapping
    ).select("file_name", "width", "slots")
    return materialize(
        select_named_fields(
            lookup_join(records_df.where(~is_header), layouts_df, ["file_name"]),
            column_mapping,
        )
    )


def _write_quarantine(records_df: DataFrame, folder: str, table_name: str) -> None:
    malformed_df = records_df.select(
        "source_file", "record_no", "broken_record"
    ).dropna(subset="broken_record")
    write_csv(malformed_df, folder, f"quarantine_{table_name}")
