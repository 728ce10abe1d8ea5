"""Connected components using distributed union-find."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.scratch import release
from tallytrace.llm.documents import store
from tallytrace.llm.kernels.union_find import unite_batches

UNION_BYTES = 8 << 20


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` in the ``(left, right)`` edges with its smallest reachable node, as ``component``.

    Each iteration runs union-find within each partition, in blocks of bounded size: before the shuffle, to reduce
    the edges of high-degree nodes, and after it, when all parents of a node are colocated. Pointer jumping then links
    each node to its grandparent. The iteration count is logarithmic in the longest path length. Children of
    high-degree nodes are salted for that join, so no task has to hold an entire component.
    """
    endpoints = (
        greatest("left", "right").alias("node"),
        least("left", "right").alias("parent"),
    )
    edges = store(
        links.where(col("left") != col("right")).select(*endpoints), expands=True
    )
    to_release = (edges,)
    aggregates = (
        F.min("parent").alias("component"),
        F.max("parent").alias("highest"),
        count("*").alias("degree"),
    )
    while True:
        forest = store(
            _union_local_edges(
                _union_local_edges(edges)
                .repartition("node")
                .sortWithinPartitions("node", "parent")
            )
        )
        release(*to_release)
        # Add a self-loop for each parent, so a node has converged if and only if it has one distinct parent.
        parents = forest.union(forest.select("parent", "parent")).groupBy("node")
        labels = store(parents.agg(*aggregates))
        if labels.where(col("component") != col("highest")).isEmpty():
            release(forest)
            return labels.select("node", "component")
        grandparents = lookup_join(
            forest.toDF("child", "node"), labels, ["node"], counts="degree"
        )
        edges = grandparents.select("child", "component").toDF("node", "parent")
        to_release = (forest, labels)


def _union_local_edges(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(
        partial(unite_batches, block_bytes=UNION_BYTES), edges.schema.toNullable()
    )
