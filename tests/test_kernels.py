"""Property-based tests comparing the NumPy kernels with brute-force implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallytrace.kernels.nearest import (
    build_tree,
    find_cells_within_radius,
    nearest_points,
)
from tallytrace.kernels.similar_amounts import count_matches

deterministic = settings(deadline=None, derandomize=True, database=None)

POSTINGS = st.lists(
    st.tuples(
        st.sampled_from("ab"),
        st.integers(0, 12),
        st.integers(85, 115),
        st.integers(1, 3),
    )
)
POINTS = st.lists(
    st.tuples(st.integers(-5, 5), st.integers(0, 1), st.integers(0, 100)),
    min_size=1,
    max_size=40,
)


def to_postings_table(rows) -> pa.Table:
    group_keys = pa.array([row[0] for row in rows], pa.string())
    offsets, cents, weights = (
        np.array([row[1:] for row in rows], np.int64).reshape(-1, 3).T
    )
    doc_ids = pa.array([str(idx) for idx in range(len(rows))], pa.string())
    id_cols = {
        "lane": group_keys,
        "source_file": group_keys,
        "vendor_id": group_keys,
        "doc_id": doc_ids,
    }
    amount_cols = {
        "cents": 1.0 * cents,
        "low_key": 81 * cents,
        "key": 99 * cents,
        "high_key": 121 * cents,
    }
    return pa.table(id_cols | amount_cols | {"offset": offsets, "weight": weights})


@deterministic
@given(POSTINGS, POSTINGS)
def test_count_matches_agrees_with_brute_force(postings, partners):
    expected = {}
    for idx, (group, second, cents, weight) in enumerate(postings):
        for role, sign in (("first", 1), ("second", -1)):
            matches = [
                (
                    weight * other_weight,
                    2 * abs(cents - other) / (cents + other),
                    sign * (time - second),
                )
                for other_group, time, other, other_weight in partners
                if other_group == group
                and 0 < sign * (time - second) <= 5
                and 10 * abs(cents - other) < cents + other
            ]
            if matches:
                weights, ratios, gaps = zip(*matches)
                expected[str(idx), role] = pytest.approx(
                    (sum(weights), min(ratios), min(gaps))
                )
    actual = count_matches(
        to_postings_table(postings), to_postings_table(partners), window=5
    ).to_pylist()
    assert {
        (r["doc_id"], r["role"]): (r["n_matches"], r["min_ratio"], r["min_gap"])
        for r in actual
    } == expected


@deterministic
@given(POINTS, st.floats(0, 30))
def test_each_point_has_one_cell_and_radius_search_covers_all_neighbours(rows, radius):
    points = np.array(rows, float)
    tree = build_tree(points, cell_size=2)

    def find_point_cell_pairs(search_radius):
        cells = find_cells_within_radius(
            tree, points, np.full(len(points), search_radius)
        )
        return sorted(
            (idx, cell) for cell, point_indices in cells for idx in point_indices
        )

    assignments = find_point_cell_pairs(0)
    assert [idx for idx, _ in assignments] == list(range(len(points)))
    neighbour_pairs = np.argwhere(
        np.linalg.norm(points[:, None] - points[None], axis=2) < radius
    )
    assert {(i, assignments[j][1]) for i, j in neighbour_pairs} <= set(
        find_point_cell_pairs(radius)
    )


@deterministic
@given(POINTS, POINTS)
def test_nearest_points_match_brute_force(query_rows, point_rows):
    queries = np.array(query_rows, float)
    points = np.array(point_rows, float)
    indices, distances = nearest_points(queries, points, k=4, cell_size=3)
    pairwise_distances = np.linalg.norm(queries[:, None] - points[None], axis=2)
    assert distances == pytest.approx(np.sort(pairwise_distances, axis=1)[:, :4])
    assert distances == pytest.approx(
        np.take_along_axis(pairwise_distances, indices, axis=1)
    )
    assert all(len(set(neighbours)) == len(neighbours) for neighbours in indices)
