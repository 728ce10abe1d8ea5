"""Vectorized traversal of complete binary trees. The root is node 1, and node n has children 2n and 2n + 1."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

_MASKED_NODES = 1 << 6
_MASK_BYTES = 1 << 19


class ReachedLeaves(NamedTuple):
    """The ``leaves`` reached by at least one row, and each row's index into that array (``places``)."""

    leaves: np.ndarray
    places: np.ndarray


class BinnedRows:
    """Binned features of similar rows, reused across trees, with per-feature bounds in ``lows`` and ``highs``."""

    def __init__(self, bins: np.ndarray) -> None:
        self.bins = bins
        self.lows = bins.min(axis=1).tolist()
        self.highs = bins.max(axis=1).tolist()
        self._all = np.packbits(np.ones(bins.shape[1], bool))
        self._outcomes = {}

    def walk(self, features: np.ndarray, thresholds: np.ndarray) -> ReachedLeaves:
        """Traverse a tree using row bitmasks, skipping branches that no row reaches."""
        splits = list(zip(features.tolist(), thresholds.tolist()))
        stack = [(1, self._all)]
        leaf_masks = {}
        while stack:
            node, mask = stack.pop()
            if node >= len(splits):
                leaf_masks[node - len(splits)] = mask
                continue
            feature, threshold = split = splits[node]
            if not self.lows[feature] <= threshold < self.highs[feature]:
                stack.append((2 * node + (threshold < self.lows[feature]), mask))
                continue
            if split not in self._outcomes:
                self._outcomes[split] = np.packbits(self.bins[feature] > threshold)
            right = mask & self._outcomes[split]
            stack += [
                child
                for child in ((2 * node + 1, right), (2 * node, mask ^ right))
                if np.count_nonzero(child[1])
            ]

        positions = np.zeros(
            self.bins.shape[1], np.min_scalar_type(len(leaf_masks) - 1)
        )
        for bit in reversed(range((len(leaf_masks) - 1).bit_length())):
            is_set = reduce(
                np.bitwise_or,
                [
                    mask
                    for idx, mask in enumerate(leaf_masks.values())
                    if idx >> bit & 1
                ],
            )
            positions += positions
            positions += np.unpackbits(is_set, count=len(positions))
        return ReachedLeaves(np.array(list(leaf_masks)), positions)


def find_leaves(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the leaf index of every row for each tree. A row goes right if its feature exceeds the threshold.

    ``columns`` has shape (n_features, n_rows). The upper levels use row bitmasks and evaluate each distinct split once
    for all rows and trees. The lower levels have many more nodes, so they use a per-row node lookup instead.
    """
    n_rows = columns.shape[1]
    n_leaves = features.shape[1]
    width = min(n_leaves, _MASKED_NODES)
    for tree, leaves in enumerate(
        _find_shallow_leaves(columns, features[:, 1:width], thresholds[:, 1:width])
    ):
        if n_leaves > width:
            leaves = _descend_to_leaves(
                columns,
                features[tree],
                thresholds[tree],
                np.arange(n_rows),
                leaves,
                width,
            )
        yield leaves


def find_rows_in_leaves(
    columns: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    row_mask: np.ndarray,
    target_leaves: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows in ``row_mask`` that reach one of a tree's ``target_leaves``, and their indices into that array.

    Below the upper levels, traversal continues only for selected rows that can still reach a target leaf.
    """
    width = min(len(features), _MASKED_NODES)
    leaf_positions = np.full(len(features), -1)
    leaf_positions[target_leaves] = np.arange(len(target_leaves))
    subtrees = next(
        _find_shallow_leaves(
            columns, features[None, 1:width], thresholds[None, 1:width]
        )
    )
    rows = np.flatnonzero(
        row_mask & (leaf_positions >= 0).reshape(width, -1).any(axis=1).take(subtrees)
    )
    positions = leaf_positions.take(
        _descend_to_leaves(
            columns, features, thresholds, rows, subtrees.take(rows), width
        )
    )
    matches = np.flatnonzero(positions >= 0)
    return rows.take(matches), positions.take(matches)


def sum_leaf_values(
    columns: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    total = np.zeros(columns.shape[1])
    for tree_values, leaves in zip(values, find_leaves(columns, features, thresholds)):
        total += tree_values.take(leaves)
    return total


def _find_shallow_leaves(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> Iterator[np.ndarray]:
    """Like ``find_leaves``, for shallow trees stored with the root at index 0."""
    n_rows = columns.shape[1]
    n_bytes = (columns.shape[1] + 7) // 8
    n_leaves = features.shape[1] + 1
    cutoffs, ranks = np.unique(thresholds, return_inverse=True)
    splits, split_ids = np.unique(
        ranks.reshape(features.shape) * len(columns) + features, return_inverse=True
    )
    split_masks, split_ids = np.empty(
        (len(splits), n_bytes), np.uint8
    ), split_ids.reshape(features.shape)
    for mask, feature, threshold in zip(
        split_masks, splits % len(columns), cutoffs[splits // len(columns)]
    ):
        mask[:] = np.packbits(columns[feature] > threshold)

    batch_size = 1 + _MASK_BYTES // (1 + n_leaves * n_bytes)
    for batch in (
        split_ids[start : start + batch_size].T
        for start in range(0, len(split_ids), batch_size)
    ):
        leaves = np.zeros((batch.shape[1], n_rows), np.uint8)
        node_masks = np.full((1, batch.shape[1], n_bytes), 255, np.uint8)
        for width in (1 << level for level in range(n_leaves.bit_length() - 1)):
            right = split_masks.take(batch[width - 1 : 2 * width - 1], axis=0)
            right &= node_masks
            leaves += leaves
            leaves += np.unpackbits(np.bitwise_or.reduce(right), axis=1, count=n_rows)
            if 2 * width < n_leaves:
                node_masks = np.stack([node_masks ^ right, right], axis=1).reshape(
                    2 * width, *right.shape[1:]
                )
        yield from leaves


def _descend_to_leaves(
    columns: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    rows: np.ndarray,
    positions: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the leaf indices of ``rows`` in one tree, starting at ``positions`` in the level with ``width`` nodes."""
    nodes = positions.astype(np.intp) + width
    feature_offsets = features.astype(np.intp) * columns.shape[1]
    for _ in range(len(features).bit_length() - width.bit_length()):
        goes_right = columns.take(feature_offsets.take(nodes) + rows) > thresholds.take(
            nodes
        )
        nodes += nodes
        nodes += goes_right
    return nodes - len(features)
