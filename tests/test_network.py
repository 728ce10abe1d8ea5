"""Test whole-graph metrics against brute-force reference implementations."""

import random
from collections import defaultdict

import pytest

from tallytrace.operators import network, rings
from tallytrace.plans.detection import fraud_distance, graph_centrality
from tallytrace.plans.formatting import document_nodes, entity_edges
from tests.comparison import run_sql_definition
from tests.ledgers import make_skewed_lines, make_line, write_tables


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Write a dense ledger with a path branching off it, an isolated document and an unreachable document."""
    path_lines = [
        make_line(f"path{n}", 0, material=f"M{n + step}")
        for n in range(2)
        for step in (0, 1)
    ]
    extra_lines = [
        make_line("gate", 0, vendor="V1", material="M0"),
        make_line("alone", None),
        make_line("apart", 0, vendor="a_alone"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("network"),
        ledger_lines=make_skewed_lines(80) + path_lines + extra_lines,
    )


@pytest.fixture(scope="module")
def links(ledger):
    """Return the graph's adjacency lists, with one neighbour entry per edge."""
    doc_ids = run_sql_definition("document_nodes", ledger)["doc_id"].to_pylist()
    adjacency = defaultdict(list, {("Document", doc_id): [] for doc_id in doc_ids})
    for edge in run_sql_definition("entity_edges", ledger).to_pylist():
        document = ("Document", edge["doc_id"])
        entity = (edge["end_label"], edge["end_id"])
        adjacency[document].append(entity)
        adjacency[entity].append(document)
    return adjacency


def reference_page_rank(adjacency, iterations):
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        contributions = dict.fromkeys(adjacency, 0.0)
        for node, neighbours in adjacency.items():
            for target in neighbours or adjacency:
                contributions[target] += ranks[node] / len(neighbours or adjacency)
        ranks = {
            node: 0.15 / len(adjacency) + 0.85 * value
            for node, value in contributions.items()
        }
    return ranks


def test_centrality_matches_reference_page_rank(spark, ledger, links):
    rows = graph_centrality(spark, ledger).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*node, len(neighbours)) for node, neighbours in links.items()
    )
    assert {row[:2]: row.centrality for row in rows} == pytest.approx(
        reference_page_rank(links, 20), rel=1e-10
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_high_degree_nodes_preserves_page_rank(spark, ledger, links):
    rows = network.page_rank(
        document_nodes(spark, ledger), entity_edges(spark, ledger), iterations=3
    ).collect()
    assert {row[:2]: row.centrality for row in rows} == pytest.approx(
        reference_page_rank(links, 3), rel=1e-10
    )


def test_fraud_distance_matches_bfs_from_each_fraud_document(spark, ledger, links):
    documents = run_sql_definition("document_nodes", ledger).to_pylist()
    distances = defaultdict(list)
    for source in (row["doc_id"] for row in documents if row["is_fraud"]):
        seen, frontier, hops = set(), {("Document", source)}, 0
        while frontier:
            for _, doc_id in frontier:
                distances[doc_id].append((hops, source))
            seen |= frontier
            frontier, hops = {
                doc
                for node in frontier
                for entity in links[node]
                for doc in links[entity]
            } - seen, hops + 1
    expected = {
        row["doc_id"]: min(distances[row["doc_id"]], default=(None, None))
        for row in documents
    }

    assert {
        row[0]: row[1:] for row in fraud_distance(spark, ledger).collect()
    } == expected
    assert {hops for hops, _ in expected.values()} >= {None, 0, 1, 2, 3}


def create_transfers_df(spark, pairs_by_run):
    edges = [
        (run, payer, payee, 2)
        for run, pairs in pairs_by_run.items()
        for payer, payee in pairs
        if payer != payee
    ]
    return spark.createDataFrame(
        edges, "source_file string, payer string, payee string, n_transfers bigint"
    )


def test_vendor_rings_are_strongly_connected_components(spark):
    rng, vendors = random.Random(5), "ABCDEFGH"
    edges_by_run = {
        str(run): {tuple(rng.sample(vendors, 2)) for _ in range(run % 16)}
        for run in range(100)
    }
    expected = []
    for run, edges in edges_by_run.items():
        reachable = set(edges)
        for _ in range(3):
            reachable |= {
                (a, c) for a, b in reachable for c in vendors if (b, c) in reachable
            }
        for vendor in vendors:
            if ring := [
                other
                for other in vendors
                if {(vendor, other), (other, vendor)} <= reachable
            ]:
                expected.append(
                    (
                        run,
                        vendor,
                        ring[0],
                        len(ring),
                        2 * sum((vendor, other) in edges for other in ring),
                    )
                )
    assert sorted(
        rings.vendor_rings(create_transfers_df(spark, edges_by_run)).collect()
    ) == sorted(expected)


def test_large_vendor_ring_needs_few_materializations(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = rings.materialize
    monkeypatch.setattr(
        rings,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    ring_edges = {(f"V{n:04}", f"V{(n + 1) % 2000:04}") for n in range(2000)}
    actual = rings.vendor_rings(
        create_transfers_df(spark, {"x": ring_edges | {("V0007", "dead end")}})
    ).collect()
    assert sorted(actual) == [("x", f"V{n:04}", "V0000", 2000, 2) for n in range(2000)]
    assert len(materialized_dfs) < 50
