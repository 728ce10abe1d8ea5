"""Tests for fold assignment, nearest neighbour search, oversampling and feature scaling."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tallytrace.ml import neighbours
from tallytrace.ml.matrix import Scaling, build_feature_matrix, with_folds
from tallytrace.ml.neighbours import nearest_neighbours
from tallytrace.ml.oversampling import oversample
from tests.comparison import assert_same_rows
from tests.ledgers import as_matrix


@pytest.fixture(scope="module")
def points():
    """Return points with very different feature scales, a third of them identical, and one extreme outlier."""
    random_points = np.random.default_rng(3).normal(size=(200, 4)) * [
        1e3,
        1e3,
        10,
        0,
    ] + [1e9, 0, 0, 7]
    return np.vstack(
        [
            random_points,
            np.tile(random_points[0], (100, 1)),
            random_points[1:3],
            [[0, 0, 0, 0]],
        ]
    )


def distances_by_document(rows, points):
    """Assert that the reported distances are correct and sorted, then return them per document."""
    neighbours_by_doc = defaultdict(list)
    for row in sorted(rows):
        assert row.doc_id != row.neighbour_doc
        assert row.distance == pytest.approx(
            np.linalg.norm(points[int(row.doc_id)] - points[int(row.neighbour_doc)])
        )
        neighbours_by_doc[int(row.doc_id)].append((row.distance, row.neighbour_doc))
    assert len(neighbours_by_doc) == len(points) and all(
        pairs == sorted(set(pairs)) for pairs in neighbours_by_doc.values()
    )
    return np.array(
        [
            [distance for distance, _ in neighbours_by_doc[index]]
            for index in range(len(points))
        ]
    )


def brute_force_knn_distances(points, k=3):
    return np.sort(np.linalg.norm(points[:, None] - points[None], axis=2), axis=1)[
        :, 1 : k + 1
    ]


@pytest.mark.usefixtures("as_if_large")
def test_cell_partitioned_search_matches_brute_force(spark, points):
    rows = nearest_neighbours(as_matrix(spark, points, [1] * len(points))).collect()
    assert distances_by_document(rows, points) == pytest.approx(
        brute_force_knn_distances(points)
    )


@pytest.mark.usefixtures("as_if_large")
def test_oversized_cells_are_searched_in_bounded_chunks(spark, points, monkeypatch):
    original_search = neighbours.nearest_points

    def size_limited_search(queries, candidates, k):
        if max(len(queries), len(candidates)) > 40:
            raise OverflowError(
                f"One task got {len(queries)} visitors and {len(candidates)} points"
            )
        return original_search(queries, candidates, k)

    monkeypatch.setattr(neighbours, "MAX_CELLS", 2)
    monkeypatch.setattr(neighbours, "nearest_points", size_limited_search)
    rows = nearest_neighbours(as_matrix(spark, points, [1] * len(points))).collect()
    assert distances_by_document(rows, points) == pytest.approx(
        brute_force_knn_distances(points)
    )


@pytest.mark.usefixtures("as_if_large")
def test_approximate_search_has_bounded_error_and_high_recall(spark, points):
    rows = nearest_neighbours(
        as_matrix(spark, points, [1] * len(points)), slack=0.1
    ).collect()
    distances = distances_by_document(rows, points)
    kth_distances = brute_force_knn_distances(points)[:, 2:] + 1e-9
    assert (distances <= 1.1 * kth_distances).all()
    assert (distances <= kth_distances).mean() >= 0.9


def test_synthetic_rows_interpolate_between_nearest_minority_neighbours(spark):
    features = np.random.default_rng(4).normal(size=(400, 3))
    matrix_df = as_matrix(spark, features, [1] * 12 + [0] * 388)
    balanced_table = oversample(matrix_df).toArrow()
    rows = balanced_table.to_pylist()

    assert Counter(row["is_fraud"] for row in rows) == {0: 388, 1: 388}
    assert sorted(int(row["doc_id"]) for row in rows if row["doc_id"]) == list(
        range(400)
    )
    synthetic_rows = [row for row in rows if not row["doc_id"]]
    for row in synthetic_rows:
        base = int(row["base_doc"])
        neighbour = int(row["neighbour_doc"])
        delta = features[neighbour] - features[base]
        assert (
            0
            < np.linalg.norm(delta)
            <= brute_force_knn_distances(features[:12])[base, 2] + 1e-9
            and neighbour < 12
        )
        assert row["features"] == pytest.approx(
            features[base] + row["fraction"] * delta
        )
    assert (
        len({(row["base_doc"], row["neighbour_doc"]) for row in synthetic_rows}) == 36
    )
    assert (
        np.histogram([row["fraction"] for row in synthetic_rows], bins=4, range=(0, 1))[
            0
        ].min()
        > 65
    )
    assert_same_rows(oversample(matrix_df.repartition(5)), balanced_table)


@pytest.mark.parametrize(
    ("labels", "sizes"),
    [([1, 0, 0], {0: 2, 1: 1}), ([0, 0, 1, 1, 1], {0: 3, 1: 3}), ([], {})],
)
def test_oversampling_requires_two_minority_documents(spark, labels, sizes):
    balanced_df = oversample(as_matrix(spark, np.ones((len(labels), 2)), labels))
    assert Counter(row.is_fraud for row in balanced_df.collect()) == sizes


def test_folds_are_stratified_shuffled_and_deterministic(spark):
    documents_df = as_matrix(spark, np.zeros((110, 1)), [1] * 7 + [0] * 103).drop(
        "features"
    )
    rows = sorted(with_folds(documents_df).collect())
    for label, expected_sizes in {1: [1, 1, 1, 2, 2], 0: [20, 20, 21, 21, 21]}.items():
        assert (
            sorted(Counter(row.fold for row in rows if row.is_fraud == label).values())
            == expected_sizes
        )
    assert sorted(with_folds(documents_df.repartition(3)).collect()) == rows
    assert sorted(with_folds(documents_df, seed=1).collect()) != rows


def test_feature_matrix_replaces_null_and_non_finite_values_with_zero(spark):
    rows = [("d", 0, None, float("nan"), float("-inf"), -2)]
    df = spark.createDataFrame(
        rows, "doc_id string, is_fraud int, a double, b double, c double, d bigint"
    )
    assert build_feature_matrix(df, ["a", "b", "c", "d"]).first().features == [
        0,
        0,
        0,
        -2,
    ]


def test_saved_scaling_applies_fitted_parameters_to_new_rows(spark, tmp_path):
    Scaling.fit(as_matrix(spark, np.array([[-3, 0.1], [1, 0.1]]), [0, 1])).save(
        spark, str(tmp_path)
    )
    scaled_df = Scaling.load(spark, str(tmp_path)).apply(
        as_matrix(spark, np.array([[5, 0.1]]), [0])
    )
    assert scaled_df.first().features == [3, 0]
