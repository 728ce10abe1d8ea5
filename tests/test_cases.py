"""Test audit cases and vendor flows, which avoid enumerating matches, against exhaustive SQL definitions."""

import random
from collections import Counter

from tallytrace.distributed.components import connected_components
from tallytrace.distributed.scratch import materialize
from tallytrace.operators.cycle_links import cycle_links
from tallytrace.operators.cycles import cycle_roles
from tallytrace.operators.lapping import lapping_links, lapping_roles
from tallytrace.plans.detection import trace_vendor_flows
from tallytrace.plans.features import group_audit_cases
from tests.comparison import assert_same_rows, run_sql_definition, read_output_records
from tests.ledgers import CREDIT_NOTE, INVOICE, make_line, write_tables


def generate_small_runs(n_runs):
    """Yield lines for small runs with many tied timestamps, where one extra or missing edge changes the cases."""
    rng = random.Random(3)
    for run in range(n_runs):
        # Credit notes never form lapping pairs, and a single vendor cannot form a cycle.
        kind, vendors = rng.choice(
            [
                (CREDIT_NOTE, "AB"),
                (CREDIT_NOTE, "ABCD"),
                (INVOICE, "A"),
                (INVOICE, "ABC"),
            ]
        )
        seconds = rng.choice(
            [range(3), range(0, 900, 100), range(0, 1500, 50), range(3900, 4500)]
        )
        for document in range(rng.randrange(3, 13)):
            second = rng.choice(seconds)
            amount = rng.choice([81, 90, 99, 110, 121, rng.randrange(60, 160)])
            for vendor in rng.choices(vendors, k=rng.choice([1, 1, 1, 2])):
                account = rng.choice(["1", "2", "3", f"own{document}", None])
                yield make_line(
                    str(document),
                    second,
                    str(amount),
                    vendor,
                    kind,
                    f"r{run}.csv",
                    sachkonto=account,
                )


def test_audit_cases_match_sql_definition(spark, tmp_path, as_if_large):
    data_dir = write_tables(
        tmp_path / "in", ledger_lines=list(generate_small_runs(1500))
    )
    expected = run_sql_definition("group_audit_cases", data_dir)
    assert_same_rows(group_audit_cases(spark, data_dir, str(tmp_path)), expected)
    case_sizes = Counter(
        record["case_id"] for record in read_output_records(tmp_path / "case_documents")
    )
    assert case_sizes == {
        row["case_id"]: row["n_documents"] for row in expected.to_pylist()
    }


def test_vendor_flows_match_sql_definition(spark, tmp_path, as_if_large):
    data_dir = write_tables(tmp_path, ledger_lines=list(generate_small_runs(300)))
    assert_same_rows(
        trace_vendor_flows(spark, data_dir),
        run_sql_definition("trace_vendor_flows", data_dir),
    )


def test_dense_run_produces_few_edges_per_posting(spark):
    columns = (
        "'run' source_file",
        "string(id) doc_id",
        "id div 10 second",
        "string(id % 7) vendor_id",
    )
    measures = (
        "cast(100 + id % 61 AS decimal(28,2)) total_amount",
        "1L typed_edges",
        "1L lapping_edges",
    )
    postings_df = materialize(spark.range(4000).selectExpr(*columns, *measures))
    for find_links, find_roles in (
        (cycle_links, cycle_roles),
        (lapping_links, lapping_roles),
    ):
        assert (
            4000
            <= find_links(postings_df, find_roles(postings_df)).count()
            <= 10 * 4000
        )


def test_connected_components_handles_long_paths_and_hubs(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (-1, -2),
        (-2, -1),
        (9000, 9000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    expected = (
        dict.fromkeys(path, 0)
        | dict.fromkeys([*range(1000, 1300), 2000], 1000)
        | {-1: -2, -2: -2}
    )
    assert sorted(actual) == sorted(expected.items())
