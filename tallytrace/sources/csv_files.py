"""CSV readers and writers using a dialect that preserves commas, quotes, newlines and surrounding whitespace."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import StructType

from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.distributed.filesystem import get_safe_output_path

_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable on read, so cap the number of records per file.
_RECORDS_PER_FILE = 1_000_000
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    rows: DataFrame, folder: str, name: str, compress: bool = False
) -> DataFrame:
    """Overwrite the CSV output ``name`` in ``folder`` and return a DataFrame that reads it back.

    The output is a directory of part files, each with a header row; sort order is preserved in file
    name order. Arrays are serialized as JSON. With ``compress``, the part files are ``.csv.gz``.
    """
    output_df = rows.withColumns(
        {
            column: to_json(column)
            for column, dtype in rows.dtypes
            if dtype.startswith("array")
        }
    )
    path = get_safe_output_path(rows.sparkSession, folder, name)
    options = _DIALECT | _GZIP if compress else _DIALECT
    output_df.write.mode("overwrite").options(
        **options, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)
    return read_csv(rows.sparkSession, folder, name, output_df.schema)


def write_csvs(
    spark: SparkSession,
    outputs: Mapping[str, DataFrame],
    folder: str,
    compress: bool = False,
) -> dict[str, DataFrame]:
    """Write multiple outputs concurrently using ``write_csv``."""
    write_tasks = [
        partial(write_csv, df, folder, name, compress) for name, df in outputs.items()
    ]
    return dict(zip(outputs, run_concurrently(spark, write_tasks)))


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read an output of ``write_csv``, failing if a header or value doesn't match ``schema``."""
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(f"{folder}/{name}")


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings. CRLF line endings are supported."""
    return spark.read.csv(
        path, header=True, escape='"', multiLine=True, enforceSchema=False
    )
