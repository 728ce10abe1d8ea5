"""Embedding near-duplicate detection: range search on a neighbour graph, with exact verification and a recall audit."""

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    forall,
    isnotnull,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.ordering import with_row_index
from tallytrace.distributed.scratch import scratch_scope
from tallytrace.functions.draws import random_sort_key
from tallytrace.llm.components import connected_components
from tallytrace.llm.documents import pack_documents, store, unpack_documents
from tallytrace.llm.kernels.vector_shards import count_in_range, vector_digests
from tallytrace.llm.sieve import split_by_bloom_filter
from tallytrace.llm.vector_graph import GraphSettings, VectorGraph

log = logging.getLogger(__name__)


class RecallError(RuntimeError):
    """Raised when graph search recall is still below the minimum after all attempts."""


@dataclass(frozen=True)
class RecallAudit:
    """Recall audit settings: ``probes`` vectors are sampled by hash and compared with all others by brute force.

    If recall is below ``least_recall``, the graph is rebuilt with a larger overlap, degree and beam width,
    up to ``attempts`` builds in total.
    """

    probes: int = 2000
    least_recall: float = 0.95
    attempts: int = 3


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: GraphSettings = GraphSettings(),
    audit: RecallAudit = RecallAudit(),
) -> DataFrame:
    """Link vectors with the same ``label`` and a double-precision cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked to it), ``component_id``
    (the smallest id in its connected component), ``kept`` (whether it has that id) and the run's ``audited_recall``.
    There are no false positives. A few links may be missed, possibly in only one direction.

    A row is never linked if its id or label is null, or if its ``embedding`` is null, empty, all zeros, or contains
    a null or non-finite value. Vectors of different lengths are never linked. Duplicate rows are counted separately,
    but identical vectors are searched once. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    vectors = embeddings.select(
        col("vec_id").cast("long"), "label", col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = (array_min("vector") != 0) | (array_max("vector") != 0)
    is_valid = (
        isnotnull("vec_id") & isnotnull("label") & is_nonzero & is_finite
    ).eqNullSafe(True)

    with scratch_scope() as retain:
        points, id_to_node = _deduplicate_points(vectors.where(is_valid))
        matches, recall = _search_with_recall_audit(points, threshold, settings, audit)
        components = connected_components(
            matches.select("node", "parent").toDF("left", "right")
        )
        counts = matches.groupBy("node").agg((F.sum("n_found") - 1).alias("n_links"))
        nodes = counts.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        members = store(lookup_join(id_to_node, nodes, ["node"]))
        canonical_ids = members.groupBy("component").agg(
            F.min("vec_id").alias("component_id"), count("*").alias("n")
        )
        linked_df = retain(
            store(lookup_join(members, canonical_ids, ["component"], counts="n"))
        )

    invalid_df = vectors.where(~is_valid).select("vec_id", lit(0), "vec_id")
    result_columns = {
        "kept": col("vec_id").eqNullSafe(col("component_id")),
        "audited_recall": lit(recall),
    }
    return (
        linked_df.select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumns(result_columns)
    )


def drop_near_duplicate_vectors(
    df: DataFrame, dedup_results: DataFrame, id_column: str = "vec_id"
) -> DataFrame:
    """Drop rows whose id ``find_near_duplicate_vectors`` marked as not kept, preserving all columns.

    ``df`` may hold the embeddings or their source documents. A row is kept if its id is null, is missing from
    ``dedup_results``, or has any result marked ``kept``. Duplicate rows are kept or dropped together. A Bloom filter
    limits the join to possible matches. Empty input produces empty output.
    """
    ids = dedup_results.groupBy("vec_id").agg(bool_or("kept").alias("kept"))
    ids_to_drop = store(ids.where(~col("kept")).select("vec_id"))
    candidates, unmatched_df = split_by_bloom_filter(
        pack_documents(df, vec_id=col(id_column).cast("long")), ids_to_drop, "vec_id"
    )
    return unpack_documents(
        unmatched_df.unionByName(
            lookup_join(candidates, ids_to_drop, ["vec_id"], "left_anti")
        )
    )


def _deduplicate_points(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct points for a ``VectorGraph`` and a mapping from each row's ``vec_id`` to its ``node``.

    Vectors are deduplicated by the SHA-256 of their values and numbered in digest order, regardless of partitioning.
    """
    df = df.withColumn("group", xxhash64("label", size("vector")))
    keyed_df = df.withColumn(
        "key",
        struct(arrow_udf(vector_digests, "binary")("vector").alias("digest"), "group"),
    )
    keys = store(keyed_df.select("vec_id", "key"))
    nodes = store(
        with_row_index(
            keys.groupBy("key").agg(count("*").alias("copies")), ["key"], "node"
        )
    )
    points = store(
        keyed_df.dropDuplicates(["key"])
        .join(nodes, "key")
        .select("node", "group", "vector", "copies")
    )
    return points, store(
        lookup_join(keys, nodes, ["key"], counts="copies").select("vec_id", "node")
    )


def _search_with_recall_audit(
    points: DataFrame, threshold: float, settings: GraphSettings, audit: RecallAudit
) -> tuple[DataFrame, float]:
    """Return the search results and recall of the first graph that passes the audit.

    Recall is the lower of the micro-average over links and the macro-average over probes.
    """
    probes = (
        points.orderBy(random_sort_key(settings.seed, "audit", "node"))
        .limit(audit.probes)
        .toArrow()
    )
    count_neighbours = partial(count_in_range, probes=probes, threshold=threshold)
    partial_counts = points.mapInArrow(count_neighbours, "node long, n_expected long")
    ground_truth = store(
        partial_counts.groupBy("node").agg(F.sum("n_expected").alias("n_expected"))
    )
    ground_truth = ground_truth.join(points.select("node", "copies"), "node")
    actual = col("n_found") - col("copies")
    expected = col("n_expected")
    for _ in range(audit.attempts):
        matches = VectorGraph.build(points, threshold, settings).search_all()
        probe_counts = (
            matches.groupBy("node")
            .agg(F.sum("n_found").alias("n_found"))
            .join(ground_truth, "node")
        )
        (recall,) = probe_counts.agg(
            least(F.sum(actual) / F.sum(expected), avg(actual / expected), lit(1.0))
        ).first()
        log.info("Recall of %.4f with %s", recall, settings)
        if recall >= audit.least_recall:
            return matches, recall
        settings = replace(
            settings,
            overlap=settings.overlap + 1,
            degree=2 * settings.degree,
            beam=2 * settings.beam,
        )
    raise RecallError(
        f"None of {audit.attempts} graphs reached a recall of {audit.least_recall}"
    )
