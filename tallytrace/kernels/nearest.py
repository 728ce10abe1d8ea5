"""Nearest-neighbour search over the cells of a k-d tree (Friedman, Bentley and Finkel, 1977)."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

_DISTANCES_PER_BATCH = 1_000_000


class Split(NamedTuple):
    """An internal node; points above ``threshold`` in ``dimension`` go to ``upper``. Leaves are integer cell ids."""

    dimension: int
    threshold: float
    lower: "Split | int"
    upper: "Split | int"


def build_tree(points: np.ndarray, cell_size: int) -> Split | int:
    """Build a k-d tree by median splits on the dimension of greatest spread, down to ``cell_size`` points per cell."""
    cell_ids = count()

    def build_node(subset: np.ndarray) -> Split | int:
        if len(subset) <= cell_size or (subset == subset[0]).all():
            return next(cell_ids)
        medians = np.median(subset, axis=0)
        dim = int(np.abs(subset - medians).mean(axis=0).argmax())
        values = subset[:, dim]
        threshold = min(medians[dim], values[values < values.max()].max())
        return Split(
            dim,
            float(threshold),
            build_node(subset[values <= threshold]),
            build_node(subset[values > threshold]),
        )

    return build_node(points)


def find_cells_within_radius(
    tree: Split | int, points: np.ndarray, radius: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell id with the indices of the ``points`` inside it or less than their ``radius`` from it."""
    stack = [(tree, np.arange(len(points)), np.zeros_like(points))]
    while stack:
        node, indices, offsets = stack.pop()
        if not len(indices):
            continue
        if isinstance(node, int):
            yield node, indices
            continue
        signed_distance = points[indices, node.dimension] - node.threshold
        for child, is_inside in (
            (node.lower, signed_distance <= 0),
            (node.upper, signed_distance > 0),
        ):
            child_offsets = offsets.copy()
            child_offsets[~is_inside, node.dimension] = signed_distance[~is_inside]
            in_range = is_inside | (
                np.linalg.norm(child_offsets, axis=1) < radius[indices]
            )
            stack.append((child, indices[in_range], child_offsets[in_range]))


def nearest_points(
    queries: np.ndarray, points: np.ndarray, k: int, cell_size: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest points, or of all points if there are fewer.

    The points are indexed in their own k-d tree to avoid an all-pairs comparison on large inputs.
    """
    tree = build_tree(points, cell_size)
    indices_by_cell = dict(
        find_cells_within_radius(tree, points, np.zeros(len(points)))
    )
    shape = (len(queries), min(k, len(points)))
    indices = np.zeros(shape, np.intp)
    distances = np.full(shape, np.inf)
    query_cells = np.zeros(len(queries), np.intp)

    def search_cell(cell: int, query_indices: np.ndarray) -> None:
        candidates = indices_by_cell[cell]
        for batch in np.array_split(
            query_indices,
            len(query_indices) * len(candidates) // _DISTANCES_PER_BATCH + 1,
        ):
            # Subtract directly: expanding the square would cause catastrophic cancellation for nearby points.
            sq_distances = sum(
                np.subtract.outer(*pair) ** 2
                for pair in zip(queries[batch].T, points[candidates].T)
            )
            all_distances = np.hstack([distances[batch], np.sqrt(sq_distances)])
            all_indices = np.hstack(
                [indices[batch], np.broadcast_to(candidates, sq_distances.shape)]
            )
            top_k = np.argsort(all_distances, axis=1, kind="stable")[:, : shape[1]]
            indices[batch], distances[batch] = (
                np.take_along_axis(x, top_k, 1) for x in (all_indices, all_distances)
            )

    for cell, query_indices in find_cells_within_radius(
        tree, queries, np.zeros(len(queries))
    ):
        search_cell(cell, query_indices)
        query_cells[query_indices] = cell
    for cell, query_indices in find_cells_within_radius(
        tree, queries, distances[:, -1]
    ):
        search_cell(cell, query_indices[query_cells[query_indices] != cell])
    return indices, distances
