"""Compute global graph metrics over documents and the vendors, accounts and materials they share.

Values always propagate through the shared entity, which avoids pairing the documents of a high-degree account.
Intermediate results are checkpointed to shared storage to limit recomputation after an executor failure.

Edges are sorted by document and partitioned into bounded-size blocks that are not reshuffled. Each superstep
shuffles only the values of nodes replicated across blocks. Documents are rarely replicated, and accounts and
materials appear only in the blocks of their own run.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from tallytrace.distributed.joins import lookup_join, spread
from tallytrace.distributed.ordering import sort_evenly
from tallytrace.distributed.scratch import materialize, release, scratch_scope
from tallytrace.kernels import link_blocks
from tallytrace.schema import DOCUMENT

LINKS_PER_SHARD = 100_000
PASSES_PER_CHECKPOINT = 10

_ENTITY_KEY = ("end_label", "end_id")
_PACKED_COLUMNS = ("documents", "entities", "degrees")
_DISTANCE_SCHEMA = "hops int, nearest_fraud_doc string"


def fraud_distance(documents: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each document's nearest known fraud document and its distance in shared-entity hops.

    Runs a multi-source shortest-path search from all fraud documents, breaking ties by lowest document ID. In each
    superstep, every block propagates distances to local convergence, then the replicas of each shared node adopt
    the shortest path found by any of them. The search ends when all replicas agree.
    """
    documents = materialize(documents.select("doc_id", "is_fraud"))
    fraud_docs = materialize(documents.where(col("is_fraud") == 1).select("doc_id"))
    blocks, copies = _partition_into_blocks(fraud_docs, edges)
    doc_replicas = copies.where(col("node_label") == DOCUMENT).withColumnRenamed(
        "node_id", "doc_id"
    )
    sources = lookup_join(doc_replicas, fraud_docs, ["doc_id"], "left_semi")
    sources = materialize(
        sources.selectExpr("block", "copy", "0 AS hops", "doc_id AS nearest_fraud_doc")
    )
    shared_replicas = _shared_node_replicas(copies)
    distance = struct("hops", "nearest_fraud_doc")
    has_converged = (F.min(distance) == F.max(distance)) & (
        count("*") == F.max("copies")
    )

    known_distances = sources.unionByName(shared_replicas, allowMissingColumns=True)
    with scratch_scope() as retain, _cached_blocks(blocks) as apply_kernel:
        while True:
            messages = apply_kernel(
                known_distances,
                link_blocks.shared_ways,
                f"node long, copies long, {_DISTANCE_SCHEMA}",
            )
            min_distances = materialize(
                messages.groupBy("node").agg(
                    F.min(distance).alias("way"), has_converged.alias("agreed")
                )
            )
            if min_distances.where("NOT agreed").isEmpty():
                break
            updated_replicas = shared_replicas.join(
                min_distances.select("node", "way.*").hint("merge"), "node", "left"
            )
            known_distances = sources.unionByName(
                updated_replicas, allowMissingColumns=True
            )
        distances = retain(
            materialize(
                apply_kernel(
                    known_distances,
                    link_blocks.all_ways,
                    f"copy long, {_DISTANCE_SCHEMA}",
                )
            )
        )
    doc_distances = doc_replicas.where("copy = node").join(
        distances.hint("merge"), "copy"
    )
    return documents.join(doc_distances.hint("merge"), "doc_id", "left").select(
        "doc_id", "hops", "nearest_fraud_doc"
    )


def page_rank(
    documents: DataFrame, edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the degree and PageRank of every document and entity, treating edges as undirected."""
    blocks, copies = _partition_into_blocks(documents, edges)
    nodes = copies.where("copy = node")
    shared_replicas = _shared_node_replicas(copies)
    n_nodes, n_isolated = nodes.agg(
        greatest(count("*"), lit(1)), count_if(col("degree") == 0)
    ).first()

    # The base rank every node receives per iteration regardless of edges, and thus the rank of an isolated node.
    base_ranks = [1 / n_nodes]
    for _ in range(iterations):
        base_ranks.append(
            (1 - damping + damping * n_isolated * base_ranks[-1]) / n_nodes
        )

    blocks = blocks.withColumn("values", lit(None).cast("array<double>"))
    for start in range(0, iterations, PASSES_PER_CHECKPOINT):
        previous_blocks = blocks
        blocks = _run_iterations(
            blocks,
            shared_replicas,
            base_ranks[start : start + PASSES_PER_CHECKPOINT + 1],
            damping,
        )
        release(previous_blocks)
    ranks = blocks.select("block", posexplode("values")).selectExpr(
        "block + pos AS node", "col AS value"
    )
    centrality = coalesce("value", lit(base_ranks[iterations])).alias("centrality")
    return nodes.join(ranks.hint("merge"), "node", "left").select(
        "node_label", "node_id", "degree", centrality
    )


def _run_iterations(
    blocks: DataFrame,
    shared_replicas: DataFrame,
    base_ranks: list[float],
    damping: float,
) -> DataFrame:
    """Advance the blocks' ``values`` by ``len(base_ranks) - 1`` PageRank iterations.

    Between iterations, only the contributions received by shared nodes (``heard``) are materialized.
    Each block replays its earlier iterations from that history.
    """

    def bind_kernel(kernel: Callable, n_iterations: int) -> Callable:
        return lambda block, replicas: kernel(
            block, replicas, base_ranks[: n_iterations + 1], damping
        )

    shared_replicas = shared_replicas.withColumn("heard", array().cast("array<double>"))
    with scratch_scope() as retain, _cached_blocks(blocks) as apply_kernel:
        for iteration in range(len(base_ranks) - 1):
            contributions = apply_kernel(
                shared_replicas,
                bind_kernel(link_blocks.shared_receipts, iteration),
                "node long, received double",
            )
            totals = contributions.groupBy("node").agg(
                F.sum("received").alias("received")
            )
            updated_replicas = shared_replicas.join(totals.hint("merge"), "node")
            shared_replicas = materialize(
                updated_replicas.withColumn(
                    "heard", array_append("heard", col("received"))
                ).drop("received")
            )
        return retain(
            materialize(
                apply_kernel(
                    shared_replicas,
                    bind_kernel(link_blocks.ranked_block, len(base_ranks) - 1),
                    blocks.schema,
                )
            )
        )


def _partition_into_blocks(
    documents: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Partition the edges into blocks and return the blocks and their node replicas.

    Each replica carries its node's total ``degree``, replica count (``copies``) and lowest replica ID (``node``).
    """
    links = edges.select("doc_id", *_ENTITY_KEY).unionByName(
        documents.select("doc_id"), allowMissingColumns=True
    )
    pack_links = partial(
        link_blocks.packed_links, size=LINKS_PER_SHARD, document_label=DOCUMENT
    )
    sorted_links = sort_evenly(links, ["doc_id"]).withColumn(
        "task", spark_partition_id()
    )
    packed_df = materialize(
        sorted_links.mapInArrow(pack_links, link_blocks.COPIES_SCHEMA)
    )
    # A node has at most one replica per block, so window partitions stay small even for high-degree nodes.
    node_window = Window.partitionBy("node_label", "node_id")
    node_aggs = {"node": F.min("copy"), "degree": F.sum("degree"), "copies": count("*")}
    copies = packed_df.drop(*_PACKED_COLUMNS).withColumns(
        {name: agg.over(node_window) for name, agg in node_aggs.items()}
    )
    return packed_df.where("copy = block").select(
        "block", *_PACKED_COLUMNS
    ), materialize(copies)


def _shared_node_replicas(copies: DataFrame) -> DataFrame:
    """Return the replicas of nodes that appear in multiple blocks."""
    return materialize(copies.where("copies > 1").drop("node_label", "node_id"))


@contextmanager
def _cached_blocks(blocks: DataFrame) -> Iterator[Callable[..., DataFrame]]:
    """Cache the blocks and yield a function that cogroups them with a DataFrame by ``block`` and applies a kernel."""
    cached_df = spread(blocks, by=["block"]).sortWithinPartitions("block").cache()

    def apply_kernel(
        df: DataFrame, kernel: Callable, schema: StructType | str
    ) -> DataFrame:
        return (
            cached_df.groupBy("block")
            .cogroup(df.groupBy("block"))
            .applyInArrow(kernel, schema)
        )

    try:
        # Populate the cache eagerly; the planner only knows its partitioning once it is materialized.
        cached_df.count()
        yield apply_kernel
    finally:
        cached_df.unpersist()
