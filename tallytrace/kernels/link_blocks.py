"""Partitioning of graph edges into blocks, with block-local PageRank and shortest-path kernels.

Each block holds a replica (``copy``) of every node incident to its edges. Replica ids are consecutive, and the
first replica's id is the block id.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# One row per replica. A block's first row also stores all of its edge endpoints and replica degrees.
COPIES_SCHEMA = """
    block long, copy long, node_label string, node_id string, degree long,
    documents binary, entities binary, degrees binary
"""


def packed_links(
    batches: Iterable[pa.RecordBatch], size: int, document_label: str
) -> Iterator[pa.RecordBatch]:
    """Split ``(task, doc_id, end_label, end_id)`` rows into blocks of ``size`` and yield ``COPIES_SCHEMA`` batches.

    A row with a null label adds only its document node. An edge with a null id counts towards degrees but is
    not traversable.
    """
    n_replicas = 0
    for edges in _chunk_batches(batches, size):
        columns = [
            edges[name].combine_chunks() for name in ("doc_id", "end_label", "end_id")
        ]
        src, dst_labels, dst = (
            pc.dictionary_encode(column, "encode") for column in columns
        )
        entity_keys = (
            np.int64(dst.indices.to_numpy()) * len(dst_labels.dictionary)
            + dst_labels.indices.to_numpy()
        )
        has_src, is_edge, has_dst = (
            column.is_valid().to_numpy(zero_copy_only=False) for column in columns
        )
        _, first_rows, entities = np.unique(
            entity_keys[is_edge], return_index=True, return_inverse=True
        )
        first_rows = np.flatnonzero(is_edge)[first_rows]
        n_documents = len(src.dictionary)
        endpoints = np.int32([src.indices.to_numpy()[is_edge], entities + n_documents])
        degrees = np.bincount(endpoints.ravel(), minlength=n_documents)

        replica_ids = (
            (edges["task"][0].as_py() << 36) + n_replicas + np.arange(len(degrees))
        )
        n_replicas += len(degrees)
        node_labels = pa.repeat(
            pa.scalar(document_label, columns[1].type), n_documents
        ), columns[1].take(first_rows)
        node_cols = pa.concat_arrays(node_labels), pa.concat_arrays(
            [src.dictionary, columns[2].take(first_rows)]
        )
        packed_cols = (
            pa.array([arr.tobytes()])
            for arr in (*endpoints[:, (has_src & has_dst)[is_edge]], degrees)
        )
        packed_cols = (
            pa.concat_arrays([arr, pa.nulls(len(replica_ids) - 1, arr.type)])
            for arr in packed_cols
        )
        yield pa.record_batch(
            [
                np.full_like(replica_ids, replica_ids[0]),
                replica_ids,
                *node_cols,
                degrees,
                *packed_cols,
            ],
            COPIES_SCHEMA.split()[::2],
        )


def shared_receipts(
    block: pa.Table, shared: pa.Table, base: Sequence[float], damping: float
) -> pa.Table:
    """Sum this block's PageRank contributions to each shared ``node`` for the iteration after ``ranked_block``."""
    contributions = _get_received_values(
        block, shared, _ranks(block, shared, base, damping)
    )
    return pa.table(
        {"node": shared["node"], "received": contributions[_get_slot_indices(shared)]}
    )


def ranked_block(
    block: pa.Table, shared: pa.Table, base: Sequence[float], damping: float
) -> pa.Table:
    """Return the block with its PageRank ``values`` advanced one iteration per entry of ``base`` after the first.

    ``shared`` contains the replicas of nodes that also appear in other blocks, with their global ``degree``. Its
    ``heard`` column lists their incoming contributions for each iteration, summed over all blocks.
    """
    ranks = pa.array([_ranks(block, shared, base, damping)], pa.list_(pa.float64()))
    return block.drop_columns("values").append_column("values", ranks)


def all_ways(block: pa.Table, known: pa.Table) -> pa.Table:
    """Compute shortest-path ``hops`` for each reachable replica, breaking ties by smallest ``nearest_fraud_doc``.

    The search starts from the ``known`` replicas with non-null hops. Only entity-to-document edges cost a hop.
    """
    documents, entities, degrees = _unpack_block(block)
    known = known.filter(known["hops"].is_valid())
    fraud_docs = known["nearest_fraud_doc"].unique().sort()
    hop_cost = max(len(fraud_docs), 1)
    unreachable_cost = 1 << 62
    doc_indices = pc.index_in(known["nearest_fraud_doc"], fraud_docs).to_numpy()
    costs = np.full(len(degrees), unreachable_cost)
    prev_costs = None
    np.minimum.at(
        costs,
        _get_slot_indices(known),
        np.int64(known["hops"].to_numpy()) * hop_cost + doc_indices,
    )
    while not np.array_equal(costs, prev_costs):
        prev_costs = costs.copy()
        np.minimum.at(costs, entities, costs.take(documents))
        np.minimum.at(costs, documents, costs.take(entities) + hop_cost)
    reachable = np.flatnonzero(costs < unreachable_cost)
    hops, doc_indices = np.divmod(costs[reachable], hop_cost)
    replica_ids = reachable + block["block"][0].as_py()
    return pa.table(
        {
            "copy": replica_ids,
            "hops": np.int32(hops),
            "nearest_fraud_doc": fraud_docs.take(doc_indices),
        }
    )


def shared_ways(block: pa.Table, known: pa.Table) -> pa.Table:
    """Return ``all_ways`` results for known replicas with a non-null ``node``, adding its replica count ``copies``."""
    paths = all_ways(block, known)
    shared = known.filter(known["node"].is_valid())
    shared_paths = paths.take(
        pc.index_in(shared["copy"], paths["copy"].combine_chunks())
    ).drop_columns("copy")
    return (
        shared_paths.add_column(0, "node", shared["node"])
        .add_column(1, "copies", shared["copies"])
        .drop_null()
    )


def _ranks(
    block: pa.Table, shared: pa.Table, base: Sequence[float], damping: float
) -> np.ndarray:
    ranks = (
        pc.list_flatten(block["values"]).to_numpy()
        if block["values"][0].is_valid
        else base[0]
    )
    global_contributions = (
        pc.list_flatten(shared["heard"]).to_numpy().reshape(len(shared), len(base) - 1)
    )
    for base_rank, totals in zip(base[1:], global_contributions.T):
        contributions = _get_received_values(block, shared, ranks)
        contributions[_get_slot_indices(shared)] = totals
        ranks = base_rank + damping * contributions
    return ranks


def _get_received_values(
    block: pa.Table, shared: pa.Table, ranks: np.ndarray | float
) -> np.ndarray:
    documents, entities, degrees = _unpack_block(block)
    degrees[_get_slot_indices(shared)] = shared["degree"].to_numpy()
    rank_per_edge = ranks / np.maximum(degrees, 1)
    contributions = np.zeros(len(degrees))
    for src, dst in ((documents, entities), (entities, documents)):
        contributions += np.bincount(dst, rank_per_edge.take(src), len(degrees))
    return contributions


def _unpack_block(block: pa.Table) -> list[np.ndarray]:
    dtypes = {"documents": np.int32, "entities": np.int32, "degrees": np.int64}
    return [
        np.frombuffer(block[name][0].as_buffer(), dtype).astype(np.int64)
        for name, dtype in dtypes.items()
    ]


def _get_slot_indices(replicas: pa.Table) -> np.ndarray:
    return replicas["copy"].to_numpy() - replicas["block"].to_numpy()


def _chunk_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        full_chunks_end = len(table) - len(table) % size
        yield from (
            table.slice(start, size) for start in range(0, full_chunks_end, size)
        )
        remainder = list(filter(len, table.slice(full_chunks_end).to_batches()))
    if remainder:
        yield pa.Table.from_batches(remainder)
