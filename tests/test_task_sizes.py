"""Tests that large ledgers are split into more tasks rather than larger ones. Input data is synthetic."""

import pyarrow.parquet as pq

from tallytrace import session
from tallytrace.plans import formatting
from tests.comparison import assert_same_rows
from tests.ledgers import as_table, make_skewed_lines, write_tables

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_export_splits_into_small_tasks_and_preserves_totals(
    spark, tmp_path, monkeypatch
):
    lines = make_skewed_lines(60)
    data_dir = write_tables(tmp_path / "data", ledger_lines=lines)
    table_path = tmp_path / "data" / "ledger_lines.parquet"
    pq.write_table(
        as_table("ledger_lines", lines), table_path, row_group_size=len(lines) // 4
    )

    def run_export(name: str) -> tuple:
        totals = formatting.format_ledger_graph(
            spark, data_dir, str(tmp_path / name)
        ).toArrow()
        return totals, len(
            list(
                (tmp_path / name / formatting.LEDGER_IMPORT / "master_cleaned").glob(
                    "*.csv"
                )
            )
        )

    expected, n_baseline_files = run_export("whole")
    monkeypatch.setattr(
        session, "TASK_BYTES", table_path.stat().st_size // 10, raising=False
    )
    totals, n_split_files = run_export("cut")

    assert n_baseline_files == 1 and n_split_files >= 3
    assert_same_rows(totals, expected)


def test_shuffle_partitions_scale_with_input_and_smaller_size_settings_are_preserved(
    spark,
):
    with session.session_settings(
        spark,
        {
            MAX_PARTITION_BYTES_KEY: "1g",
            ADVISORY_PARTITION_SIZE_KEY: "2MB",
            SHUFFLE_PARTITIONS_KEY: "8",
        },
    ):
        tuned_session = session.with_small_tasks(spark, 100 * session.TASK_BYTES)
        assert session.with_small_tasks(spark, session.TASK_BYTES) is spark
        assert [
            spark.conf.get(key)
            for key in (MAX_PARTITION_BYTES_KEY, SHUFFLE_PARTITIONS_KEY)
        ] == ["1g", "8"]
    settings = [
        int(tuned_session.conf.get(key))
        for key in (
            MAX_PARTITION_BYTES_KEY,
            ADVISORY_PARTITION_SIZE_KEY,
            SHUFFLE_PARTITIONS_KEY,
        )
    ]
    assert settings == [session.TASK_BYTES, 2 << 20, 100]
