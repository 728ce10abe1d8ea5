"""Clean raw posting lines into typed, labelled lines with ids.

Raw lines have a ``source_file``, which identifies their run, and a ``row_id``, which can be of any sortable
type and defines the ordering for "first" and "last". Cleaning never drops rows, including duplicates. All
cleaning steps also support streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, xxhash64

from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.scratch import materialize
from tallytrace.functions.aggregates import count_sum
from tallytrace.functions.keys import extend_id, run_scoped_id
from tallytrace.functions.parsing import (
    at_time_of_day,
    blank_to_null,
    parse_amount,
    parse_datetime,
)
from tallytrace.schema import CLEAN_LABEL, LEDGER_FIELDS

CLEAN_COLUMNS = (
    "row_id",
    "source_file",
    "dataset_type",
    *(field.clean for field in LEDGER_FIELDS),
    "datetime",
    "is_fraud",
    "doc_id",
    "line_item_id",
)


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Select the ledger fields under their clean names. Blank strings and missing columns become null."""
    raw_columns = set(raw.columns)
    null_string = lit(None).cast("string")
    fields = (
        (blank_to_null(f.raw) if f.raw in raw_columns else null_string).alias(f.clean)
        for f in LEDGER_FIELDS
    )
    return raw.select("row_id", "source_file", *fields)


def standardize(raw: DataFrame) -> DataFrame:
    """Apply the cleaning steps that need no run metadata: column names, amounts, labels and ids."""
    label = coalesce("label", lit(CLEAN_LABEL))
    doc_id = run_scoped_id(col("doc_number"))
    return normalize_columns(raw).withColumns(
        {
            "amount": parse_amount(col("amount")),
            "label": label,
            "is_fraud": (label != CLEAN_LABEL).cast("int"),
            "doc_id": doc_id,
            "line_item_id": extend_id(doc_id, col("line_position")),
        }
    )


def clean_daily_lines(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Clean lines that have only a time of day, looking up their date and dataset type in ``runs``.

    Both sides of the join are plain scans, so Spark broadcasts ``runs`` when it is small and
    otherwise adaptively splits the skewed partitions of a large run.
    """
    return (
        standardize(raw)
        .join(
            runs.select("source_file", "dataset_type", "run_date"),
            "source_file",
            "left",
        )
        .withColumn("datetime", at_time_of_day(col("run_date"), col("timestamp")))
        .select(*CLEAN_COLUMNS)
    )


def clean_dated_lines(raw: DataFrame, dataset_type: str) -> DataFrame:
    """Clean lines whose entry time is a full ``YYYY-MM-DD HH:MM:SS`` timestamp."""
    return (
        standardize(raw)
        .withColumns(
            {
                "dataset_type": lit(dataset_type),
                "datetime": parse_datetime(col("timestamp"), " "),
            }
        )
        .select(*CLEAN_COLUMNS)
    )


def quality_report(lines: DataFrame) -> DataFrame:
    """Summarize cleaned lines in one row: vendor coverage, null amounts and datetimes, and duplicate line ids."""
    counts = {
        "n_lines": F.count("*"),
        "n_with_vendor": F.count("vendor_id"),
        "n_null_amounts": F.count("*") - F.count("amount"),
        "n_null_datetimes": F.count("*") - F.count("datetime"),
    }
    return (
        lines.groupBy("line_item_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .agg(
            *(count_sum(name).alias(name) for name in counts),
            F.count("*").alias("n_line_ids")
        )
        .select(
            "n_lines",
            "n_with_vendor",
            try_divide(100.0 * col("n_with_vendor"), "n_lines").alias("vendor_pct"),
            "n_null_amounts",
            "n_null_datetimes",
            "n_line_ids",
            (col("n_lines") - col("n_line_ids")).alias("n_duplicate_ids"),
        )
    )


def duplicate_line_ids(lines: DataFrame) -> DataFrame:
    """Return each duplicate line id with its line count and number of distinct versions (``n_versions``).

    One version means that a line was resent, which inflates its document's total. Multiple versions mean
    that different lines share a position. Only lines with a duplicate id hash are compared in full.
    """
    hashed_lines = lines.withColumn("id_hash", xxhash64("line_item_id"))
    # Nearly all ids are unique, so partial aggregation before the shuffle would only waste task memory.
    hashes = hashed_lines.select("id_hash").repartition("id_hash")
    duplicate_hashes = materialize(
        hashes.groupBy("id_hash").count().where(col("count") > 1)
    )
    return (
        lookup_join(
            hashed_lines, duplicate_hashes, ["id_hash"], "left_semi", counts="count"
        )
        .groupBy("line_item_id", *(field.clean for field in LEDGER_FIELDS))
        .agg(F.count("*").alias("n_lines"), F.min("row_id").alias("row_id"))
        .groupBy("line_item_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_versions"),
            F.min("row_id").alias("first_row_id"),
        )
        .where(col("n_lines") > 1)
    )


def fraud_subset(df: DataFrame) -> DataFrame:
    """Return the rows flagged as fraud."""
    return df.where(col("is_fraud") == 1)
