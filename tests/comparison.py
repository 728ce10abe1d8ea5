"""Helpers for reading results without Spark and comparing them as multisets of rows."""

import csv
import io
from datetime import datetime
from math import isclose
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tallytrace.plans.definitions import sql_definition
from tallytrace.session import session_settings


def run_sql_definition(job: str, data_dir: str) -> pa.Table:
    """Run the SQL definition of ``job`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql_definition(job)))


def parse_csv_records(text: str) -> list[list[str]]:
    """Parse CSV text with the standard library reader, skipping blank lines."""
    csv.field_size_limit(2**30)
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]


def read_output_records(output_dir: Path) -> list[dict]:
    """Read the records of a CSV output directory in part-file order."""
    parts = [
        parse_csv_records(path.read_bytes().decode())
        for path in sorted(output_dir.glob("*.csv"))
    ]
    return [
        dict(zip(header, record)) for header, *records in parts for record in records
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows output by its Parquet scans, after pruning and data skipping."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (query := df.select("*")).collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def roc_auc(rows: list[Row]) -> float:
    """Compute the area under the ROC curve by pairwise comparison of fraud and non-fraud scores."""
    fraud_scores, clean_scores = (
        [row.score for row in rows if row.is_fraud == label] for label in (1, 0)
    )
    return float(
        (np.sign(np.subtract.outer(fraud_scores, clean_scores)).mean() + 1) / 2
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple:
        return repr([v for v in row if not isinstance(v, float)]), [
            round(v, 6) for v in row if isinstance(v, float)
        ]

    rows = (
        [v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r.values()]
        for r in table.to_pylist()
    )
    return sorted(rows, key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
