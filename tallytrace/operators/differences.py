"""Diff two graph snapshots, such as two stored versions.

The snapshots are unioned and aggregated rather than joined, so hot nodes and duplicate edges are partially
aggregated before each table's single shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, struct, when

from tallytrace.operators.graph import PropertyGraph
from tallytrace.operators.loading import ARRIVAL, NODE_KEY
from tallytrace.schema import DOCUMENT

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def diff_nodes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each node's ``change`` with its ``before`` and ``after`` properties. Keys must be unique on each side.

    For a node on both sides, ``properties`` lists the sorted names of those that differ under null-safe comparison;
    for other nodes it is empty. Nodes that were reloaded unchanged are omitted.
    """
    property_cols = sorted(set(after.columns) - {*NODE_KEY, *ARRIVAL})
    old, new = (
        F.max(when(col("_sign") == sign, struct(*property_cols))) for sign in (-1, 1)
    )
    node_versions = (
        _union_with_sign(before, after)
        .groupBy(*NODE_KEY)
        .agg(old.alias("before"), new.alias("after"))
    )

    old, new = col("before"), col("after")
    change = when(old.isNull(), ADDED).when(new.isNull(), REMOVED).otherwise(CHANGED)
    changed_properties = (
        when((change == CHANGED) & ~old[name].eqNullSafe(new[name]), name)
        for name in property_cols
    )
    diff_cols = {
        "change": change,
        "properties": array_compact(array(*changed_properties)),
    }
    return node_versions.where(~old.eqNullSafe(new)).withColumns(diff_cols)


def diff_edges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return added and removed edges with their ``change`` type and number of copies ``n``.

    Edges have no key, so they are identified by their endpoints, type and properties. An edge whose amount was
    corrected appears as both removed and added. Arrival order is ignored.
    """
    identity_cols = [name for name in after.columns if name not in ARRIVAL]
    net_counts = (
        _union_with_sign(before, after)
        .groupBy(*identity_cols)
        .agg(F.sum("_sign").alias("n"))
        .where(col("n") != 0)
    )
    change = when(col("n") > 0, ADDED).otherwise(REMOVED)
    return net_counts.select(
        *identity_cols, change.alias("change"), F.abs("n").alias("n")
    )


def diff_graphs(before: PropertyGraph, after: PropertyGraph) -> DataFrame:
    """Return node and edge differences in one DataFrame, each with its count ``n``.

    Edges are reported under their start document, and parallel edges with the same ``change`` share a row.
    The result is empty for equal graphs.
    """
    nodes = diff_nodes(before.nodes, after.nodes).select(
        lit("node").alias("element"),
        "change",
        *NODE_KEY,
        lit(1).cast("long").alias("n"),
        "properties",
        col("before.name").alias("old_name"),
        col("after.name").alias("new_name"),
    )
    edges = (
        diff_edges(before.edges, after.edges)
        .groupBy(
            "change",
            col("start_id").alias("node_id"),
            "edge_type",
            "end_label",
            "end_id",
        )
        .agg(F.sum("n").alias("n"))
        .withColumns({"element": lit("edge"), "node_label": lit(DOCUMENT)})
    )
    return nodes.unionByName(edges, allowMissingColumns=True)


def _union_with_sign(before: DataFrame, after: DataFrame) -> DataFrame:
    old, new = (
        df.drop(*ARRIVAL).withColumn("_sign", lit(sign))
        for df, sign in ((before, -1), (after, 1))
    )
    return old.unionByName(new)
