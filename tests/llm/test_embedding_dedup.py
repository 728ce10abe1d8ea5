"""Tests for neighbour-graph embedding deduplication against brute-force cosine similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallytrace.llm import jobs
from tallytrace.llm.embedding_dedup import (
    RecallAudit,
    RecallError,
    find_near_duplicate_vectors,
    drop_near_duplicate_vectors,
)
from tallytrace.llm.kernels.flat_graph import (
    build_graph,
    greedy_search,
    find_medoid,
    robust_prune,
    normalize_vectors,
)
from tallytrace.llm.vector_graph import VectorGraph
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    brute_force_components,
    make_document_rows,
)


def generate_clusters(seed, sizes, noise, dimensions=32):
    """Generate one cluster per size around a random centre. ``noise=0.14`` gives cosine similarities of about 0.98."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(len(sizes), dimensions)).repeat(sizes, axis=0)
    return centres + noise * rng.normal(size=centres.shape)


def create_embeddings_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("node", "vector", "group", "key", "n_links", "kept"), lit("extra")
    )
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    return embeddings.repartition(3).withColumns(conflicting_columns)


def reference_embedding_dedup(vectors, labels):
    norms = np.linalg.norm(vectors, axis=1)
    links = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & np.equal.outer(
        labels, labels
    )
    components = brute_force_components(
        range(len(vectors)), lambda left, right: links[left, right]
    )
    return [
        (n, links[n].sum() - 1, min(components[n]), n == min(components[n]))
        for n in range(len(vectors))
    ]


def test_robust_prune_drops_edges_occluded_by_closer_neighbour():
    angles = np.array([0, 0.1, 0.2, -0.3, 2.5])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    candidates = np.array([[1, 2, 3, 4]])
    assert robust_prune(points, [0], candidates, 9, 1.2).tolist() == [
        [True, False, True, True]
    ]
    assert robust_prune(points, [0], candidates, 9, 1.0).tolist() == [
        [True, False, True, False]
    ]
    assert robust_prune(points, [0], candidates, 1, 1.2).tolist() == [
        [True, False, False, False]
    ]


def test_range_search_from_medoid_has_high_recall():
    points = np.float32(
        normalize_vectors(generate_clusters(1, [400, 40, *[2] * 300, *[1] * 900], 0.1))
    )
    graph = build_graph(points, degree=12, beam=16, alpha=1.2, seed=0)
    entry_points = np.full((len(points), 1), find_medoid(points))
    query_indices, _, similarities = greedy_search(
        graph, points, points, entry_points, 16, 0.98
    )
    match_counts = np.bincount(
        query_indices[similarities >= 0.98], minlength=len(points)
    )
    assert (
        np.mean(match_counts / (points @ points.T >= 0.98).sum(axis=1)) > 0.9
        and match_counts.max() > 300
    )
    assert len(graph.targets) <= 2 * 12 * len(points)


def test_large_clusters_stay_connected_across_shards(spark, tiny_pieces):
    angles = np.linspace(0, 3, 25)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    collinear = np.arange(1, 201)[:, None] * generate_clusters(4, [1], 0)
    clusters = [
        generate_clusters(1, [450], 0.05),
        generate_clusters(2, [400], 0),
        generate_clusters(3, [1, 2, 3] * 60, 0.12),
        chain,
        collinear,
    ]
    vectors = np.random.default_rng(0).permutation(np.concatenate(clusters))
    labels = np.arange(len(vectors)) % 10 == 0
    embeddings = create_embeddings_df(
        spark, list(zip(range(len(vectors)), vectors.tolist(), map(int, labels)))
    )

    actual = sorted(find_near_duplicate_vectors(embeddings).collect())
    expected = reference_embedding_dedup(vectors, labels)
    assert all(
        row.n_links <= expected_row[1] and row.component_id >= expected_row[2]
        for row, expected_row in zip(actual, expected)
    )
    assert (
        np.mean(
            [
                row[:4] == expected_row
                for row, expected_row in zip(actual, expected, strict=True)
            ]
        )
        > 0.99
    )
    assert (
        0.99
        < actual[0].audited_recall
        <= sum(row.n_links for row in actual) / sum(row[1] for row in expected)
    )


def test_stored_vectors_with_injected_duplicates_match_brute_force(
    spark, small_data, tmp_path
):
    stored_rows = sorted(
        spark.read.parquet(f"{small_data}/embeddings.parquet").collect()
    )
    source_rows = [*stored_rows, *stored_rows[:200], *stored_rows[:20] * 5]
    vectors = np.array([row.embedding for row in source_rows])
    vectors = np.float32(
        vectors
        + vectors.std() * np.random.default_rng(0).normal(0, 0.14, vectors.shape)
    )
    rows = [
        (vec_id, vector.tolist(), row.label)
        for vec_id, (vector, row) in enumerate(zip(vectors, source_rows))
    ]
    embeddings = create_embeddings_df(spark, rows).withColumn(
        "embedding", col("embedding").cast("array<float>")
    )
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")

    expected = reference_embedding_dedup(
        np.float64(vectors), [row.label for row in source_rows]
    )
    assert (
        sorted(
            row[:4] for row in jobs.similar_embeddings(spark, str(tmp_path)).collect()
        )
        == expected
    )
    assert 50 < sum(not row[3] for row in expected) < 250


def test_invalid_rows_have_no_links_and_threshold_is_exact(spark):
    def make_unit_vector(cosine):
        return [cosine, (1 - cosine**2) ** 0.5]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 0.0],
    ] * 2
    rows = [(100 + index, vector, 1) for index, vector in enumerate(invalid_vectors)]
    rows += [
        (200, [1.0, 0.0], None),
        (201, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        (202, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (203, [1.0, 0.0], 2),
        (204, make_unit_vector(0.98 - 1e-12), 2),
        (205, [1.0] * 20_000, 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (5, [1e300, 0.0], 1),
        (5, [1e300, 0.0], 1),
        (-3, [1e-300, 0.0], 1),
        (7, make_unit_vector(0.98 + 1e-12), 1),
    ]
    expected_linked = [
        (5, 3, -3, False),
        (5, 3, -3, False),
        (-3, 3, -3, True),
        (7, 3, -3, False),
    ]
    actual = find_near_duplicate_vectors(create_embeddings_df(spark, rows)).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        expected_singletons + expected_linked
    )


def test_low_recall_retries_with_wider_beam_then_raises(spark, monkeypatch):
    beam_widths = []

    def search_without_matches(graph):
        beam_widths.append(graph.settings.beam)
        return graph.points.selectExpr("node", "node AS parent", "copies AS n_found")

    monkeypatch.setattr(VectorGraph, "search_all", search_without_matches)
    with pytest.raises(RecallError):
        find_near_duplicate_vectors(
            create_embeddings_df(spark, [(1, [1.0], 0), (2, [2.0], 0)]),
            audit=RecallAudit(attempts=2),
        )
    assert beam_widths == [16, 32]


def test_drops_documents_whose_vectors_are_all_duplicates(spark, tiny_pieces):
    rows = EDGE_CASE_ROWS + make_document_rows(["text"] * 60) + [(3, "hot", None)] * 40
    dedup_rows = [(vec_id, vec_id % 3 > 0) for vec_id in range(50)] + [
        (6, True),
        (None, True),
        (2**62, False),
    ]
    dedup_results = spark.createDataFrame(dedup_rows, "vec_id long, kept boolean")
    documents = create_documents_df(spark, rows)
    documents = documents.withColumn("vec_id", lit("extra"))
    dropped_ids = {2**62, *range(0, 50, 3)} - {6}

    deduplicated = drop_near_duplicate_vectors(documents, dedup_results, "doc_id")
    assert deduplicated.columns == documents.columns
    assert Counter(row[:3] for row in deduplicated.collect()) == Counter(
        row for row in rows if row[0] not in dropped_ids
    )
    assert drop_near_duplicate_vectors(
        documents, dedup_results.limit(0), "doc_id"
    ).count() == len(rows)
    assert (
        drop_near_duplicate_vectors(
            documents.limit(0), dedup_results, "doc_id"
        ).collect()
        == []
    )


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []
