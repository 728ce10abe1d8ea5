"""A flat nearest-neighbour graph over one shard's unit vectors, with batched greedy search.

See Subramanya et al., "DiskANN", 2019, for robust pruning, and Manohar et al., "ParlayANN", 2024, for batching.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from tallytrace.llm.kernels.ragged import (
    iter_balanced_ranges,
    sizes_to_bounds,
    concat_ranges,
)

QUERIES_PER_STEP = 512
_PAIRS_PER_STEP = 1 << 16
_VALUES_PER_STEP = 1 << 16


class Graph(NamedTuple):
    """Adjacency lists in CSR format: the neighbours of node n are ``targets[bounds[n] : bounds[n + 1]]``."""

    targets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, sources: np.ndarray, targets: np.ndarray, size: int) -> Self:
        """Build a directed graph from the given edges."""
        return cls(
            np.sort(sources << 32 | targets) & 0xFFFFFFFF,
            sizes_to_bounds(np.bincount(sources, minlength=size)),
        )

    @classmethod
    def both_ways(cls, sources: np.ndarray, targets: np.ndarray, size: int) -> Self:
        """Build an undirected graph by adding reverse edges, so that every node is reachable."""
        return cls.of(np.append(sources, targets), np.append(targets, sources), size)

    def follow(
        self, query_ids: np.ndarray, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each query with every neighbour of its node, yielding bounded-size chunks."""
        starts = self.bounds[nodes]
        degrees = self.bounds[nodes + 1] - starts
        for first, last in iter_balanced_ranges(
            sizes_to_bounds(degrees), _PAIRS_PER_STEP
        ):
            chunk_degrees = degrees[first:last]
            yield query_ids[first:last].repeat(chunk_degrees), self.targets.take(
                concat_ranges(starts[first:last], chunk_degrees)
            )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision, rescaling first to avoid overflow and underflow."""
    scaled = np.float64(vectors) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_similarities(
    queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute the row-wise dot product of ``queries[query_ids]`` and ``points[nodes]``."""
    similarities = np.empty(len(query_ids), points.dtype)
    chunk_size = 1 + _VALUES_PER_STEP // points.shape[1]
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_ids), chunk_size)
    ):
        np.einsum(
            "pd,pd->p",
            queries.take(query_ids[chunk], axis=0),
            points.take(nodes[chunk], axis=0),
            out=similarities[chunk],
        )
    return similarities


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point that minimizes the sum of squared distances to all others."""
    return int((points @ points.sum(axis=0)).argmax())


def greedy_search(
    graph: Graph,
    points: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    threshold: float = np.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query id, node and cosine similarity of each final candidate, sorted by query, then nearest first.

    Each query starts at its row of ``entry_points`` and expands its best open candidates until none remain. The
    beam width starts at ``beam`` and doubles whenever candidates with a similarity of at least ``threshold``
    fill more than half of it.
    """
    visited, cutoffs = np.zeros(len(queries) * len(points), bool), np.full(
        len(queries), -np.inf
    )

    def score_candidates(
        query_ids: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        pair_keys = query_ids * len(points) + nodes
        pair_keys = np.sort(pair_keys.compress(~visited.take(pair_keys)))
        visited[pair_keys] = True
        query_ids, nodes = np.divmod(
            pair_keys.compress(np.diff(pair_keys, prepend=-1) > 0), len(points)
        )
        similarities = cosine_similarities(queries, query_ids, points, nodes)
        above_cutoff = np.flatnonzero(similarities > cutoffs.take(query_ids))
        return (
            query_ids[above_cutoff],
            nodes[above_cutoff],
            similarities[above_cutoff],
            np.ones(len(above_cutoff), bool),
        )

    pool = [
        score_candidates(
            np.arange(len(queries)).repeat(entry_points.shape[1]), entry_points.ravel()
        )
    ]
    while True:
        query_ids, nodes, similarities, is_open = columns = [
            np.concatenate(column) for column in zip(*pool)
        ]
        match_counts = np.bincount(
            query_ids[similarities >= threshold], minlength=len(queries)
        )
        beam_widths = beam << np.int64(
            np.ceil(np.log2(np.maximum(2 * match_counts / beam, 1)))
        )
        sizes = np.bincount(query_ids, minlength=len(queries))
        top_indices = np.argsort(4 * query_ids - similarities)[
            concat_ranges(sizes_to_bounds(sizes)[:-1], np.minimum(sizes, beam_widths))
        ]
        query_ids, nodes, similarities, is_open = (
            column[top_indices] for column in columns
        )
        if not is_open.any():
            return query_ids, nodes, similarities

        bounds = sizes_to_bounds(np.minimum(sizes, beam_widths))
        cutoffs = np.where(sizes >= beam_widths, similarities[bounds[1:] - 1], -np.inf)
        open_cumsum = sizes_to_bounds(is_open)
        expansion_limits = open_cumsum[bounds[:-1]] + 1 + beam_widths // 4
        to_expand = is_open & (
            (open_cumsum[1:] <= expansion_limits[query_ids])
            | (similarities >= threshold)
        )
        pool = [(query_ids, nodes, similarities, is_open & ~to_expand)]
        pool += [
            score_candidates(*pairs)
            for pairs in graph.follow(query_ids[to_expand], nodes[to_expand])
        ]


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Return a mask selecting up to ``degree`` of each node's ``candidates``, which must be sorted nearest first.

    A candidate is pruned if it is at least ``alpha`` times closer to an already selected neighbour than to the node.
    """
    candidate_points = points[candidates]
    # For unit vectors, 1 - cosine is half the squared distance.
    node_dists = 1 - np.einsum("ncd,nd->nc", candidate_points, points[nodes])
    pairwise_dists = 1 - candidate_points @ candidate_points.transpose(0, 2, 1)
    keep_mask = np.ones(candidates.shape, bool)
    for i in range(candidates.shape[1] - 1):
        remaining = slice(i + 1, None)
        keep_mask[:, remaining] &= ~keep_mask[:, [i]] | (
            alpha**2 * pairwise_dists[:, i, remaining] > node_dists[:, remaining]
        )
    return keep_mask & (keep_mask.cumsum(axis=1) <= degree)


def build_graph(
    points: np.ndarray, degree: int, beam: int, alpha: float, seed: int
) -> Graph:
    """Build the graph by inserting shuffled points in batches of doubling size, searching from the medoid for each."""
    medoid = find_medoid(points)
    edges = np.empty((2, 0), np.int64)
    n_inserted = 0
    order = np.random.default_rng(seed).permutation(
        np.delete(np.arange(len(points)), medoid)
    )
    while len(
        batch := order[n_inserted : n_inserted + min(n_inserted + 1, QUERIES_PER_STEP)]
    ):
        graph = Graph.both_ways(*edges, len(points))
        entry_points = np.full((len(batch), 1), medoid)
        # The graph is connected, so every search returns the same number of candidates.
        candidates = greedy_search(graph, points, points[batch], entry_points, beam)[
            1
        ].reshape(len(batch), -1)
        keep_mask = robust_prune(points, batch, candidates, degree, alpha)
        edges = np.append(
            edges, [batch.repeat(keep_mask.sum(axis=1)), candidates[keep_mask]], axis=1
        )
        n_inserted = n_inserted + len(batch)
    return Graph.both_ways(*edges, len(points))
