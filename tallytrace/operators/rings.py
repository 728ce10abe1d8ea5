"""Vendor ring detection: groups of vendors connected by payment cycles of any length."""

from functools import partial, reduce

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.scratch import materialize, release, scratch_scope
from tallytrace.operators.timeline import (
    apply_run_window,
    build_timeline,
    seconds_until,
)

# Ring detection runs dozens of joins, each against a table of all vendors across all runs.
_loop_lookup_join = partial(lookup_join, in_loop=True)


def vendor_transfers(documents: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Count ``payer`` to ``payee`` transitions between consecutive vendor documents within the time window."""

    def with_payee(timeline: DataFrame, window: WindowSpec) -> DataFrame:
        return timeline.withColumns(
            {"payee": lead("payer").over(window), "gap": seconds_until(1, window)}
        )

    vendor_docs = documents.withColumnRenamed("last_vendor", "payer").dropna(
        subset=["timestamp", "payer"]
    )
    return (
        apply_run_window(
            build_timeline(vendor_docs, keep=["payer"]), with_payee, after=1
        )
        .where(
            (col("payer") != col("payee"))
            & col("gap").between(1, limits.window_seconds)
        )
        .groupBy("source_file", "payer", "payee")
        .agg(count("*").alias("n_transfers"))
    )


def vendor_rings(transfers: DataFrame) -> DataFrame:
    """Return each run's ring members with ring id (min vendor id), ring size and outgoing transfers in the ring."""
    transfers = materialize(transfers)
    rings = materialize(_strongly_connected_components(transfers))
    for role in ("payer", "payee"):
        transfers = _loop_lookup_join(
            transfers,
            rings.toDF("source_file", role, f"{role}_ring"),
            ["source_file", role],
        )
    members = (
        transfers.where(col("payer_ring") == col("payee_ring"))
        .groupBy(
            "source_file",
            col("payer").alias("vendor_id"),
            col("payer_ring").alias("ring_id"),
        )
        .agg(F.sum("n_transfers").alias("n_transfers"))
    )
    ring_sizes = rings.groupBy("source_file", "ring_id").agg(
        count("*").alias("ring_size")
    )
    with_sizes = _loop_lookup_join(members, ring_sizes, ["source_file", "ring_id"])
    return with_sizes.select(
        "source_file", "vendor_id", "ring_id", "ring_size", "n_transfers"
    )


def _strongly_connected_components(transfers: DataFrame) -> DataFrame:
    """Label vendors with their strongly connected component; singleton components may be omitted."""
    edges = _trim_dead_ends(transfers.select("source_file", "payer", "payee"))
    components = []
    while not components or not edges.isEmpty():
        with scratch_scope() as retain:
            resolved, remaining_edges = map(
                retain, _split_components(edges, seed=len(components))
            )
        release(edges)
        components.append(resolved)
        edges = remaining_edges
    return reduce(DataFrame.unionByName, components)


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges whose payer has no incoming edges or whose payee has no outgoing edges."""
    payers, payees = (
        edges.select("source_file", role).distinct() for role in ("payer", "payee")
    )
    trimmed = edges.join(
        payees.toDF("source_file", "payer"), ["source_file", "payer"], "left_semi"
    )
    return materialize(
        trimmed.join(
            payers.toDF("source_file", "payee"), ["source_file", "payee"], "left_semi"
        )
    )


def _split_components(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the components resolved by label propagation, and the edges that may lie within unresolved ones.

    Vendors are assigned random priorities. A vendor's forward label is the minimum among its ancestors
    and its backward label the minimum among its descendants, both including itself. Members of a component
    share both labels. If the two labels name the same vendor, that vendor's component is fully resolved.
    """
    vendor_key = ["source_file", "vendor_id"]
    label_aggs = {
        d: F.min(when(col("way") == d, col("first"))).alias(d)
        for d in ("forward", "backward")
    }
    labels = materialize(
        _propagate_labels(edges, seed).groupBy(*vendor_key).agg(*label_aggs.values())
    )
    is_resolved = col("forward") == col("backward")

    members = labels.where(is_resolved)
    ring_ids = members.groupBy("source_file", "forward").agg(
        F.min("vendor_id").alias("ring_id")
    )
    resolved = _loop_lookup_join(members, ring_ids, ["source_file", "forward"]).select(
        *vendor_key, "ring_id"
    )

    unresolved = labels.where(~is_resolved).select(
        *vendor_key, struct("forward", "backward")
    )
    remaining = edges
    for role in ("payer", "payee"):
        remaining = _loop_lookup_join(
            remaining,
            unresolved.toDF("source_file", role, f"{role}_part"),
            ["source_file", role],
        )
    remaining = remaining.where(col("payer_part") == col("payee_part")).select(
        "source_file", "payer", "payee"
    )
    return materialize(resolved), _trim_dead_ends(materialize(remaining))


def _propagate_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Propagate the minimum label forward and backward along the edges until convergence.

    Uses pointer jumping: since reachability is transitive, each vendor also receives the label of the vendor its
    current label points to. Whole path segments update at once, so a long ring takes about log n iterations.
    """
    node_key = ["source_file", "way", "vendor_id"]
    stack_expr = "stack(2, 'forward', payer, payee, 'backward', payee, payer) AS (way, vendor_id, listener)"
    bidirectional_edges = edges.selectExpr("source_file", stack_expr)
    initial_label = struct(
        xxhash64(lit(seed), "vendor_id").alias("priority"), "vendor_id"
    )
    labels = materialize(
        bidirectional_edges.select(
            "source_file",
            "way",
            explode(array("vendor_id", "listener")).alias("vendor_id"),
        )
        .distinct()
        .withColumns({"first": initial_label, "changed": lit(True)})
    )
    while not labels.where("changed").isEmpty():
        shortcuts = labels.selectExpr(
            "source_file",
            "way",
            "first.vendor_id AS vendor_id",
            "vendor_id AS listener",
        )
        labelled_edges = _loop_lookup_join(
            bidirectional_edges.union(shortcuts), labels, node_key
        )
        messages = labelled_edges.selectExpr(
            "source_file", "way", "listener", "first", "true"
        )
        groups = (
            labels.withColumn("changed", lit(False)).union(messages).groupBy(*node_key)
        )
        updated = materialize(
            groups.agg(F.min(struct("first", "changed")).alias("best")).select(
                *node_key, "best.*"
            )
        )
        release(labels)
        labels = updated
    return labels
