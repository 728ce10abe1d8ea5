"""Tests for the detectors on boundary values, dense ledgers and empty ledgers."""

from fractions import Fraction
from functools import partial

import pytest

from tallytrace.config import Thresholds
from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.operators import cycles, lapping
from tallytrace.operators.cycle_steps import vendor_steps
from tallytrace.operators.features import MODEL_FEATURES, compute_ledger_features
from tallytrace.plans import detection
from tallytrace.plans.catalog import all_jobs
from tallytrace.plans.inputs import ledger_graph, ledger_postings
from tests.comparison import assert_same_rows, run_sql_definition
from tests.ledgers import (
    CREDIT_NOTE,
    PAYMENT,
    RECEIPT,
    make_skewed_lines,
    make_line,
    write_tables,
)

WORKED_EXAMPLE = [
    make_line("a", 0, "60", "V1"),
    make_line("a", 0, "40", "V1"),
    make_line("b", 2, "500", "V2"),
    make_line("c", 4, "110", "V1", RECEIPT),
    make_line("d", 8, "50"),
    make_line("e", 13, "105", "V1", PAYMENT),
    make_line("f", 300, "90", "V1"),
    make_line("g", 301, "100", "V1", CREDIT_NOTE),
]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), ledger_lines=WORKED_EXAMPLE)


@pytest.fixture(scope="module")
def example_features(spark, example):
    return (
        compute_ledger_features(ledger_graph(spark, example))
        .orderBy("doc_id")
        .toArrow()
        .to_pydict()
    )


def assert_match_definitions(spark, data_dir, jobs):
    def check_job(job):
        assert_same_rows(
            all_jobs()[job](spark, data_dir), run_sql_definition(job, data_dir)
        )

    run_concurrently(spark, [partial(check_job, job) for job in jobs], at_once=4)


@pytest.mark.parametrize(
    ("feature", "values"),
    {
        "vendor_edges": [2, 1, 1, 0, 0, 1, 1],
        "time_to_next": [2, 2, 4, 5, 287, 1, 0],
        "cycle_count": [4, 4, 2, 0, 0, 2, 0],
        "min_cycle_duration": [4, 4, 4, 0, 0, 300, 0],
        "max_cycle_amount": [710, 710, 710, 0, 0, 690, 0],
        "lapping_pair_count": [4, 0, 2, 0, 0, 2, 0],
        "lapping_min_diff_ratio": [0.0952, 1, 0.0952, 1, 1, 0.1053, 1],
        "lapping_score": [0.8927, 0, 0.4463, 0, 0, 0, 0],
        "density_1min": [4, 3, 2, 1, 0, 1, 0],
        "density_5min": [5, 5, 4, 3, 2, 1, 0],
        "chain_count": [1, 1, 1, 1, 0, 0, 0],
        "min_chain_seconds": [8, 8, 8, 8, 0, 0, 0],
        "amount_vendor_zscore": [0, 0, 1.4142, 0, 0, -1.4142, 0],
        "vendor_doc_count": [5, 1, 5, 0, 0, 5, 5],
    }.items(),
)
def test_worked_example_has_expected_features(example_features, feature, values):
    assert example_features[feature] == pytest.approx(values, abs=1e-4)


def test_labels_do_not_leak_into_features(spark, example_features, tmp_path):
    relabelled_dir = write_tables(
        tmp_path, ledger_lines=[row | {"label": "Kickback"} for row in WORKED_EXAMPLE]
    )
    actual = (
        compute_ledger_features(ledger_graph(spark, relabelled_dir))
        .orderBy("doc_id")
        .toArrow()
        .to_pydict()
    )
    assert all(actual[name] == example_features[name] for name in MODEL_FEATURES)


def test_detectors_respect_custom_thresholds(spark, example):
    config = Thresholds(
        window_seconds=301, lapping_ratio=Fraction("0.21"), rapid_gap_seconds=6
    )
    postings_df = ledger_postings(spark, example)
    assert {
        row.end_doc for row in cycles.circular_payments(postings_df, config).collect()
    } == {"a_c", "a_f", "a_g"}
    assert ("a_c", "a_f") in lapping.lapping_pairs(postings_df, config).select(
        "doc1", "doc2"
    ).collect()
    assert sorted(
        row.chain_length
        for row in detection.rapid_chains(spark, example, config).collect()
    ) == [3, 3, 4]


@pytest.mark.parametrize(
    "wrong", [{"window_seconds": 0}, {"lapping_ratio": 0.2}, {"min_chain_length": 9}]
)
def test_invalid_thresholds_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Thresholds(**wrong)


def test_counts_trillions_of_matches_without_enumerating_them(spark):
    """Use 20,000 postings in each of three consecutive seconds, for vendors A, B and A respectively."""
    n = 20_000
    postings_df = spark.range(3 * n).selectExpr(
        "'run' AS source_file",
        "string(id) AS doc_id",
        "id % 3 AS second",
        "if(id % 3 = 1, 'B', 'A') AS vendor_id",
        "cast(1000000 + id AS decimal(28,2)) AS total_amount",
        "1L AS typed_edges",
        "1L AS lapping_edges",
    )
    assert cycles.cycle_roles(postings_df).groupBy("n_matches").count().collect() == [
        (n * n, 3 * n)
    ]
    assert lapping.lapping_roles(postings_df).groupBy(
        "n_matches"
    ).count().collect() == [(n, 2 * n)]
    assert {row[2:4] for row in cycles.shortest_cycles(postings_df).collect()} == {
        ("0", "1")
    }


@pytest.mark.parametrize("n_vendors", [10, 250])
def test_vendor_steps_stay_bounded_with_one_posting_per_second(spark, n_vendors):
    """Vendors post round-robin, so k * (n_vendors - 1) postings by others precede a vendor's k-th next posting."""
    postings_df = spark.range(3000).selectExpr(
        "'run' AS source_file",
        "string(id) AS doc_id",
        "id AS second",
        f"string(id % {n_vendors}) AS vendor_id",
        "cast(id AS decimal(28,2)) AS total_amount",
        "1L AS typed_edges",
    )
    cells_df = postings_df.toDF(
        "source_file", "least_doc", "second", "vendor_id", "top", "edges"
    )
    assert vendor_steps(cells_df, 300).count() <= 5 * 3000
    n_matches = sum(k * (n_vendors - 1) for k in range(1, 300 // n_vendors + 1))
    interior_df = cycles.cycle_roles(postings_df).where("second BETWEEN 300 AND 2699")
    assert interior_df.groupBy("n_matches", "min_duration").count().collect() == [
        (n_matches, n_vendors, 3 * 2400)
    ]


def test_evidence_partners_form_valid_matches(spark, tmp_path):
    data_dir = write_tables(tmp_path, ledger_lines=make_skewed_lines(90))
    postings_df = ledger_postings(spark, data_dir)
    for find_partners, job, role_cols in [
        (
            cycles.example_partners,
            "circular_payments",
            ["start_doc", "middle_doc", "end_doc"],
        ),
        (lapping.closest_partners, "lapping_pairs", ["doc1", "doc2"]),
    ]:
        matches = {
            frozenset(row.values())
            for row in run_sql_definition(job, data_dir).select(role_cols).to_pylist()
        }
        partners = dict(
            find_partners(postings_df, postings_df.select("doc_id")).collect()
        )
        assert set(partners) == set().union(*matches)
        assert all(
            frozenset([doc_id, *partner_ids]) in matches
            for doc_id, partner_ids in partners.items()
        )
