"""Tests that the optimized tree kernels match naive reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from tallytrace.kernels.trees import find_leaves


def reference_leaf_indices(bins, features, thresholds):
    nodes = np.ones(bins.shape[1], int)
    while nodes[0] < len(features):
        nodes = 2 * nodes + (
            bins[features[nodes], np.arange(len(nodes))] > thresholds[nodes]
        )
    return nodes - len(features)


@pytest.mark.parametrize("depth", [0, 1, 6, 9])
@pytest.mark.parametrize("n_rows", [1, 203])
def test_bitwise_traversal_matches_reference_leaf_indices(depth, n_rows):
    rng = np.random.default_rng(depth)
    bins, (features, thresholds) = rng.integers(6, size=(5, n_rows)), rng.integers(
        5, size=(2, 4, 1 << depth)
    )
    expected = [
        reference_leaf_indices(bins, *tree).tolist()
        for tree in zip(features, thresholds)
    ]
    assert [
        leaves.tolist() for leaves in find_leaves(bins, features, thresholds)
    ] == expected
