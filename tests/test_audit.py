"""Tests for the end-to-end audit and the CLI."""

import inspect
import json

import pyarrow.parquet as pq
import pytest

from tallytrace.__main__ import main
from tallytrace.plans.catalog import all_jobs
from tallytrace.sources.tables import read_table
from tests.ledgers import make_line, write_tables


def make_labelled_lines(size):
    """Build ledger lines where every other document is labelled as fraud and has a larger amount."""
    return [
        make_line(
            str(n), 7 * n, str(n + n % 2 * 500), label="Kickback" if n % 2 else None
        )
        for n in range(size)
    ]


def test_cli_passes_thresholds_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallytrace.__main__.build_session", lambda master: spark)
    data_dir = write_tables(
        tmp_path / "in", ledger_lines=[make_line(str(n), 10 * n) for n in range(4)]
    )
    main(
        [
            "rapid_chains",
            data_dir,
            "--output",
            str(tmp_path),
            "--rapid-gap-seconds",
            "11",
        ]
    )
    assert pq.read_table(tmp_path / "rapid_chains.parquet")[
        "total_seconds"
    ].to_pylist() == [30]


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())
