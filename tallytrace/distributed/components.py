"""Connected components using alternating large-star and small-star operations, in about log n iterations.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.scratch import materialize, release, scratch_scope

_SYMMETRIC_EDGES_EXPR = (
    "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each connected ``node`` in a two-column edge list with its ``component``, the smallest reachable node.

    The edge count never grows. A high-degree node's neighbours are only aggregated or joined with salting,
    never collected.
    """
    endpoints = (
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("neighbour"),
    )
    edges = materialize(
        edge_list.select(*endpoints).where("node != neighbour").distinct()
    )
    while True:
        with scratch_scope() as keep:
            min_neighbours = _find_min_neighbours(
                edges.selectExpr(_SYMMETRIC_EDGES_EXPR)
            )
            if min_neighbours.where("least < node AND degree > 1").isEmpty():
                release(edges)
                return keep(min_neighbours).select(
                    "node", col("least").alias("component")
                )
            # Connect each node's local minimum to its larger neighbours, then to the node and its smaller neighbours.
            larger = lookup_join(
                edges.toDF("neighbour", "node"),
                min_neighbours,
                ["node"],
                counts="degree",
            )
            large_star = materialize(
                larger.select("neighbour", "least").toDF("node", "neighbour")
            )
            smaller = lookup_join(
                large_star, _find_min_neighbours(large_star), ["node"], counts="degree"
            )
            small_star = smaller.selectExpr(
                "if(neighbour = least, node, neighbour) AS node", "least AS neighbour"
            )
            small_star = keep(materialize(small_star.distinct()))
        release(edges)
        edges = small_star


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_node = least("node", F.min("neighbour")).alias("least")
    return materialize(edges.groupBy("node").agg(min_node, count("*").alias("degree")))
