"""Per-shard kernels for vector search: clustering, neighbour graph construction and range search."""

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallytrace.kernels.vectors import as_matrix
from tallytrace.llm.kernels.flat_graph import (
    QUERIES_PER_STEP,
    Graph,
    build_graph,
    cosine_similarities,
    greedy_search,
    find_medoid,
    normalize_vectors,
)
from tallytrace.llm.kernels.ragged import (
    to_binary_array,
    flatten_list_array,
    to_list_array,
    bounds_to_row_indices,
)
from tallytrace.llm.kernels.union_find import find_roots
from tallytrace.llm.kernels.words import mix_hash_bits

CENTROIDS_SCHEMA = "shard long, centres array<double>"
ASSIGNMENTS_SCHEMA = "node long, shard long, detour double"
EXITS_TYPE = "array<struct<shard long, entry long>>"
ADJACENCY_SCHEMA = f"node long, neighbours array<long>, exits {EXITS_TYPE}"
SEARCH_RESULTS_SCHEMA = f"node long, parent long, n_found long, exits {EXITS_TYPE}"

_ITERATIONS = 8
# The search runs in float32, so its threshold is relaxed by this margin before candidates are verified.
_ROUNDING_TOLERANCE = 1e-4


def vector_digests(vectors: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each vector's values, truncated to 16 bytes."""
    return pa.array(
        [
            sha256(raw).digest()[:16]
            for raw in to_binary_array(*flatten_list_array(vectors)).to_pylist()
        ],
        pa.binary(),
    )


def fit_centroids(sample: pa.Table) -> pa.Table:
    """Fit spherical k-means to a shard's centred sample and return its mean, then ``n_clusters`` unit directions.

    Clustering by direction evenly splits even near-duplicates, which would otherwise share one nearest centroid.
    """
    points = _extract_unit_vectors(sample.sort_by("node"))
    n_clusters = sample["n_clusters"][0].as_py()
    centred = points - points.mean(axis=0)
    labels = np.arange(len(points)) % n_clusters
    for _ in range(_ITERATIONS):
        directions = np.equal.outer(np.arange(n_clusters), labels) @ centred
        directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(min=1e-300)
        labels = (centred @ directions.T).argmax(axis=1)
    return pa.table(
        {
            "shard": sample["shard"][:1],
            "centres": [np.append(points.mean(axis=0), directions)],
        }
    )


def assign_clusters(
    rows: pa.Table, fitted: pa.Table, overlap: int, jitter: float
) -> pa.Table:
    """Assign each row to its top ``overlap`` clusters, adding each one's gap from the best score to ``detour``."""
    points = _extract_unit_vectors(rows)
    nodes = rows["node"].to_numpy()
    mean, *directions = (
        fitted["centres"][0].values.to_numpy().reshape(-1, points.shape[1])
    )
    shards = mix_hash_bits(
        fitted["shard"].to_numpy().view(np.uint64)
        + np.arange(len(directions), dtype=np.uint64)
    )
    noise = mix_hash_bits(nodes.view(np.uint64)[:, None] ^ shards) / 2.0**64
    scores = (points - mean) @ np.transpose(directions) + jitter * noise
    best = np.argsort(-scores, axis=1)[:, :overlap]
    detours = (rows["detour"].to_numpy() + scores.max(axis=1))[
        :, None
    ] - np.take_along_axis(scores, best, axis=1)
    columns = [
        nodes.repeat(best.shape[1]),
        shards.view(np.int64)[best.ravel()],
        detours.ravel(),
    ]
    return pa.table(columns, ["node", "shard", "detour"])


def link_members(
    members: pa.Table, threshold: float, **graph_options: float
) -> pa.Table:
    """Build the shard's graph and return each member's ``neighbours`` and ``exits`` (links to their home shards).

    Only neighbours within twice the angle of ``threshold`` get an exit: beyond that, no query can match both nodes.
    """
    members = members.sort_by("node")
    points = np.float32(_extract_unit_vectors(members))
    nodes = members["node"].to_numpy()
    home_shards = members["home"].to_numpy()
    targets, bounds = build_graph(points, **graph_options)
    close_edges = np.flatnonzero(
        cosine_similarities(points, bounds_to_row_indices(bounds), points, targets)
        >= 2 * threshold**2 - 1 - _ROUNDING_TOLERANCE
    )
    exits = _build_exit_lists(
        home_shards[targets[close_edges]],
        nodes[targets[close_edges]],
        close_edges.searchsorted(bounds),
    )
    return pa.table(
        {
            "node": nodes,
            "neighbours": to_list_array(nodes[targets], bounds),
            "exits": exits,
        }
    )


def search_shard(
    visitors: pa.Table, members: pa.Table, threshold: float, beam: int
) -> pa.Table:
    """Run a range search for each query in ``visitors``, starting from the medoid and the query's ``entry`` node.

    Matches are verified in float64. ``n_found`` only counts copies of matches whose home is this shard, so it can
    be summed across shards. ``exits`` holds one entry point per shard that the matches link to. Matching pairs are
    returned only as a union-find forest, in ``parent``.
    """
    members = members.sort_by("node")
    points = _extract_unit_vectors(members)
    queries = _extract_unit_vectors(visitors)
    member_ids = members["node"].to_numpy()
    points_f32 = np.float32(points)
    graph = _build_induced_subgraph(members)
    query_ids = visitors["node"].to_numpy()
    entries = member_ids.searchsorted(visitors["entry"].to_numpy())
    entries = np.stack([np.full(len(entries), find_medoid(points)), entries], axis=1)
    home_copies = members["copies"].to_numpy() * (
        members["home"].to_numpy() == members["shard"].to_numpy()
    )
    exits = _ShardExits(members["exits"].combine_chunks())

    n_nodes = len(visitors) + len(members)
    relaxed_threshold = threshold - _ROUNDING_TOLERANCE
    roots = np.arange(n_nodes)
    n_found = np.zeros(n_nodes, np.int64)
    exit_batches = []
    for start in range(0, len(queries), QUERIES_PER_STEP):
        batch = slice(start, start + QUERIES_PER_STEP)
        query_idx, nodes, similarities = greedy_search(
            graph,
            points_f32,
            np.float32(queries[batch]),
            entries[batch],
            beam,
            relaxed_threshold,
        )
        query_idx, nodes = (
            column[similarities >= relaxed_threshold]
            for column in (query_idx + start, nodes)
        )
        verified = (
            cosine_similarities(queries, query_idx, points, nodes) >= threshold
        ) | (query_ids[query_idx] == member_ids[nodes])
        query_idx, nodes = query_idx[verified], nodes[verified]
        np.add.at(n_found, query_idx, home_copies[nodes])
        roots = find_roots(
            np.append(query_idx, np.arange(n_nodes)),
            np.append(nodes + len(visitors), roots),
            n_nodes,
        )
        exit_batches.append(exits.one_per_shard(query_idx, nodes))

    exit_query_idx, shards, entries = map(np.concatenate, zip(*exit_batches))
    nodes, exit_lists = np.append(query_ids, member_ids), _build_exit_lists(
        shards, entries, exit_query_idx.searchsorted(np.arange(n_nodes + 1))
    )
    results = pa.table(
        {"node": nodes, "parent": nodes[roots], "n_found": n_found, "exits": exit_lists}
    )
    return results.filter(
        (np.arange(n_nodes) < len(visitors)) | (nodes != nodes[roots])
    )


def count_in_range(
    batches: Iterable[pa.RecordBatch], probes: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each probe, count by brute force the copies of other points in its ``group`` that meet ``threshold``."""
    expected = np.zeros(len(probes), np.int64)
    groups = probes["group"].to_numpy()
    for rows in (
        rows for batch in batches for rows in pa.table(batch).to_batches(2048)
    ):
        for group in np.intersect1d(groups, rows["group"].to_numpy()):
            group_probes = probes.filter(groups == group)
            candidates = rows.filter(rows["group"].to_numpy() == group)
            is_other_node = np.not_equal.outer(
                group_probes["node"].to_numpy(), candidates["node"].to_numpy()
            )
            in_range = (
                _extract_unit_vectors(group_probes)
                @ _extract_unit_vectors(candidates).T
                >= threshold
            ) & is_other_node
            expected[groups == group] += in_range @ candidates["copies"].to_numpy()
    yield pa.record_batch(
        {"node": probes["node"].to_numpy(), "n_expected": expected}
    ).filter(expected > 0)


class _ShardExits:
    """Lookup from a shard's members to their ``(shard, entry)`` exits, deduplicated by member and target shard."""

    def __init__(self, exit_lists: pa.Array):
        shards, self._entries = (
            field.to_numpy() for field in exit_lists.flatten().flatten()
        )
        self._shards, self._numbers = np.unique(shards, return_inverse=True)
        member_idx = bounds_to_row_indices(exit_lists.offsets.to_numpy())
        unique_idx = np.unique(
            member_idx * len(self._shards) + self._numbers, return_index=True
        )[1]
        self._of_member = Graph.of(member_idx[unique_idx], unique_idx, len(exit_lists))

    def one_per_shard(
        self, query_idx: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pick one exit per query and shard its matches link to. Return (query, shard, entry) arrays in that order."""
        query_offset = query_idx.min(initial=np.iinfo(np.int32).max)
        selected = np.full((QUERIES_PER_STEP, len(self._shards)), -1)
        for local_idx, exits in self._of_member.follow(
            query_idx - query_offset, members
        ):
            selected[local_idx, self._numbers[exits]] = exits
        local_idx, shard_idx = np.nonzero(selected >= 0)
        return (
            local_idx + query_offset,
            self._shards[shard_idx],
            self._entries[selected[local_idx, shard_idx]],
        )


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalize_vectors(as_matrix(rows["vector"]))


def _build_induced_subgraph(members: pa.Table) -> Graph:
    """Build a graph from the merged adjacency lists, dropping edges to nodes outside ``members``."""
    neighbours, bounds = flatten_list_array(members["neighbours"].combine_chunks())
    targets = (
        pc.index_in(neighbours, members["node"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    return Graph.of(
        bounds_to_row_indices(bounds)[targets >= 0], targets[targets >= 0], len(members)
    )


def _build_exit_lists(
    shards: np.ndarray, entries: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    return to_list_array(
        pa.StructArray.from_arrays([shards, entries], ["shard", "entry"]), bounds
    )
