"""Tests that approximate profiling statistics stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from tallytrace.plans.exploration import approx_amount_median, approx_entity_cardinality
from tests.comparison import run_sql_definition
from tests.ledgers import make_line, write_tables


def read_lines_by_group(data_dir):
    groups = defaultdict(list)
    for row in run_sql_definition("clean_lines", data_dir).to_pylist():
        groups[row["source_file"]].append(row)
        groups["ALL"].append(row)
    return groups


def test_approx_cardinality_is_within_error_bound(spark, medium_data):
    groups = read_lines_by_group(medium_data)
    estimates = approx_entity_cardinality(spark, medium_data).collect()
    assert {row.source_file: row.n_rows for row in estimates} == {
        name: len(lines) for name, lines in groups.items()
    }
    for row in estimates:
        for estimate, column in zip(
            row[2:], ("vendor_id", "gl_account_id", "doc_number")
        ):
            exact = len({line[column] for line in groups[row.source_file]} - {None})
            assert abs(estimate - exact) <= (0.05 * exact + 2 if exact else 0)


def test_approx_median_is_an_input_amount_within_rank_error_bound(spark, medium_data):
    groups = read_lines_by_group(medium_data)
    estimates = approx_amount_median(spark, medium_data).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = sorted(
            line["amount"]
            for line in groups[row.source_file]
            if line["amount"] is not None
        )
        assert row[1:4] == (len(amounts), amounts[0], amounts[-1])
        ranks = range(
            bisect_left(amounts, row.median_amount) + 1,
            bisect_right(amounts, row.median_amount) + 1,
        )
        assert (
            min(abs(rank - len(amounts) / 2) for rank in ranks)
            <= len(amounts) / 1000 + 1
        )


def test_approx_median_handles_large_and_null_amounts(spark, tmp_path):
    large_amounts = [f"9999999999999999.9{cent}" for cent in (7, 8, 9)]
    lines = [
        *(make_line("1", 0, amount) for amount in large_amounts),
        make_line("1", 0, "n/a", run="b.csv"),
    ]
    rows = approx_amount_median(
        spark, write_tables(tmp_path, ledger_lines=lines)
    ).collect()
    median = Decimal(large_amounts[1])
    assert {row.source_file: row.median_amount for row in rows} == {
        "a.csv": median,
        "ALL": median,
        "b.csv": None,
    }
