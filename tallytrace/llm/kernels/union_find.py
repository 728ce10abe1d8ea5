"""Union-find over blocks of edges held in memory by a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallytrace.llm.kernels.ragged import coalesce_batches, overlap_batches


def find_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes, return the smallest node in its connected component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def unite_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each block of ``(node, parent)`` edges to one per non-root node, pointing to its component's minimum."""
    for edges in overlap_batches(coalesce_batches(batches, block_bytes)):
        endpoints = pa.concat_arrays(edges.columns)
        nodes = pc.unique(endpoints).sort()
        roots = find_roots(
            *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1), len(nodes)
        )
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(roots[children])}
        )
