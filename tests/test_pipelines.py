"""Tests for pipelines from CSV files and the unlabelled ledger to feature tables and reports, on synthetic input."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tallytrace.distributed import filesystem
from tallytrace.plans import evaluation, features
from tallytrace.sources.csv_files import read_csv
from tallytrace.sources.csv_folder import read_records
from tallytrace.sources.landing import DICTIONARY_FILE
from tests.comparison import assert_same_rows, parse_csv_records
from tests.ledgers import write_files, write_tables
from tests.test_sources import LANDING_FILES


@pytest.fixture(scope="module")
def files(small_data):
    ledger_files = dict(
        zip(*pq.read_table(f"{small_data}/ledger_files.parquet").to_pydict().values())
    )
    edge_cases = {
        "a +%20.csv": 'Belegnummer,Kreditor\r\n1,"\r\n\r\n\n"\r\n',
        "z_expls.csv": "Menge,Label\nX\n1,2,3\n,Y",
    }
    return LANDING_FILES | ledger_files | edge_cases


@pytest.fixture(scope="module")
def csv_dir(files, tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("landing"), files)


def parse_records_by_header(files, explanations):
    """Yield (file name, record number, fields) for explanation or ledger files; fields is None if there are too many."""
    for name, text in sorted(files.items()):
        if (
            name.endswith(".csv")
            and name != DICTIONARY_FILE
            and ("_expls" in name) == explanations
        ):
            header, *records = parse_csv_records(text) or [[]]
            for record_number, record in enumerate(records, 1):
                fields = {
                    column: value or None for column, value in zip(header, record)
                }
                yield name, record_number, (
                    fields if len(record) <= len(header) else None
                )


def assert_written(spark, output_dir, name, expected):
    """Assert that the CSV output matches, treating null and "" as equal because CSV does not distinguish them."""
    actual = read_csv(
        spark, str(output_dir), name, from_arrow_schema(expected.schema)
    ).fillna("")
    columns = [
        column.fill_null("") if column.type == pa.string() else column
        for column in expected.columns
    ]
    assert_same_rows(actual, pa.table(columns, expected.column_names))


def test_read_records_matches_python_csv_module(spark, files, tmp_path):
    rng, unquoted = random.Random(1), ["", "", " ", "a", "é\\", "#", " b ", "\t"]
    values = [
        *unquoted,
        *(
            f'"{text}"'
            for text in (
                *unquoted,
                ",",
                '""',
                "\n",
                "\r",
                "x\r\n",
                '""\n""',
                "y" * 3000,
            )
        ),
    ]

    def generate_random_csv():
        records = (
            ",".join(rng.choices(values, k=rng.randrange(5)))
            for _ in range(rng.choice([1, 3, 3000]))
        )
        return "".join(rng.choice(["\n", "\r\n"]) + record for record in records)

    files = {name: text for name, text in files.items() if name.endswith(".csv")}
    files |= {f"random_{idx}.csv": generate_random_csv() for idx in range(30)}
    expected = [
        (name, record_number, [value or None for value in record])
        for name, text in sorted(files.items())
        for record_number, record in enumerate(parse_csv_records(text))
    ]
    records_df = read_records(
        spark, filesystem.list_files(spark, write_files(tmp_path, files))
    ).drop("record")
    for actual_row, expected_row in zip(
        sorted(records_df.collect()), expected, strict=True
    ):
        assert actual_row == expected_row


def test_leaderboard_shows_empty_string_for_prefix_only_model_name(spark, tmp_path):
    scores = [
        {
            "doc_id": "d",
            "model_name": "3_",
            "fold": 1,
            "is_fraud": 1,
            "score": 0.9,
            "prediction": 1,
        }
    ]
    assert (
        evaluation.model_leaderboard(spark, write_tables(tmp_path, trial_scores=scores))
        .first()
        .model
        == ""
    )
