"""A distributed nearest-neighbour graph, built on overlapping shards and searched across them.

*Points* are distinct vectors, stored as rows with a unique ``node``, a ``group``, the ``vector`` and its number of
``copies``. Points are only compared within a group. Each is assigned to a few shards of bounded size, the best of
which is its *home* shard.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.ordering import top_n_per_group
from tallytrace.distributed.scratch import release, scratch_scope
from tallytrace.functions.draws import random_uniform
from tallytrace.llm.documents import store
from tallytrace.llm.kernels import vector_shards as kernels

POINTS_PER_SHARD = 4096
VISITORS_PER_TASK = 8192
MAX_CLUSTERS = 64
SAMPLES_PER_CLUSTER = 64


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction and search parameters.

    Attributes:
        overlap: the number of shards a point is assigned to when its group spans several.
        degree: the maximum number of edges a point keeps when inserted into a shard. Edges are traversed both ways.
        alpha: an edge is pruned if an already selected neighbour is closer to its target by this factor.
        beam: the initial beam width of a search. It is doubled for queries with many points in range.
    """

    overlap: int = 2
    degree: int = 12
    alpha: float = 1.2
    beam: int = 16
    seed: int = 42


@dataclass(frozen=True)
class VectorGraph:
    """The materialized ``points``, with each node's ``shards`` (home shard first) and merged adjacency ``lists``."""

    points: DataFrame
    shards: DataFrame
    lists: DataFrame
    threshold: float
    settings: GraphSettings

    @classmethod
    def build(
        cls,
        points: DataFrame,
        threshold: float,
        settings: GraphSettings = GraphSettings(),
    ) -> Self:
        """Build a robust-pruned graph in each shard, then merge each point's adjacency lists across its shards."""
        shards = _assign_overlapping_shards(points, settings)
        options = {
            name: getattr(settings, name)
            for name in ("degree", "alpha", "beam", "seed")
        }
        by_shard = _explode_shards(
            points.select("node", "vector").join(shards, "node")
        ).groupBy("shard")
        shard_adjacency = by_shard.applyInArrow(
            lambda rows: kernels.link_members(rows, threshold, **options),
            kernels.ADJACENCY_SCHEMA,
        )
        merged_lists = (
            array_distinct(flatten(collect_list(name))).alias(name)
            for name in ("neighbours", "exits")
        )
        return cls(
            points,
            shards,
            store(shard_adjacency.groupBy("node").agg(*merged_lists)),
            threshold,
            settings,
        )

    def search_all(self) -> DataFrame:
        """Run a range search from every point, returning rows of ``node``, ``parent`` and ``n_found``.

        A node's ``n_found`` values sum to the number of copies in its range, including its own, and the ``parent``
        edges connect all matches. Each point searches its own shards first, then every shard referenced by the merged
        adjacency lists of its matches, until no unvisited shard remains. A cluster of near-duplicates is therefore
        found in full even if it spans many shards. Shard visits scale with the cluster's size times its shard count.
        """
        search = partial(
            kernels.search_shard, threshold=self.threshold, beam=self.settings.beam
        )
        home_entry = struct(col("home").alias("shard"), col("node").alias("entry"))
        members = _explode_shards(
            self.points.drop("group").join(self.shards, "node").join(self.lists, "node")
        )
        members = members.withColumn("exits", array_prepend("exits", home_entry))

        local_queries = members.withColumn("entry", col("node")).groupBy("shard")
        results = new_results = store(
            local_queries.applyInArrow(
                lambda rows: search(rows, rows), kernels.SEARCH_RESULTS_SCHEMA
            )
        )
        visited = _explode_shards(self.shards).select("node", "shard")
        while True:
            outgoing_edges = new_results.select("node", inline("exits")).groupBy(
                "node", "shard"
            )
            frontier = store(
                outgoing_edges.agg(F.min("entry").alias("entry")).join(
                    visited, ["node", "shard"], "left_anti"
                )
            )
            if frontier.isEmpty():
                return results.drop("exits")
            queries = frontier.join(
                self.points.select("node", col("vector").alias("vector")), "node"
            )
            new_results = store(
                _apply_to_shard_chunks(
                    queries,
                    members,
                    _shard_sizes(frontier),
                    search,
                    kernels.SEARCH_RESULTS_SCHEMA,
                ),
                expands=True,
            )
            results = results.union(new_results)
            visited = visited.union(frontier.select("node", "shard"))


def _assign_overlapping_shards(points: DataFrame, settings: GraphSettings) -> DataFrame:
    """Start with one shard per group and recursively split oversized shards by running k-means on a sample.

    Each point is assigned to its best few clusters. The assignment jitter increases at each level, so that even
    vectors with the same direction are eventually split across shards.
    """
    assignments = points.select(
        "node", col("group").alias("shard"), lit(0.0).alias("detour")
    )
    target_clusters = least(
        ceil(2 * settings.overlap * col("n") / POINTS_PER_SHARD), lit(MAX_CLUSTERS)
    )
    n_clusters = greatest(target_clusters, lit(4 * settings.overlap))
    for level in count():
        with scratch_scope() as keep:
            oversized = _shard_sizes(assignments, above=POINTS_PER_SHARD)
            if oversized.isEmpty():
                break
            to_reassign = lookup_join(
                assignments, oversized, ["shard"], counts="n"
            ).join(points.select("node", "vector"), "node")
            random_value = random_uniform(settings.seed, f"level {level}", "node")
            is_sample = random_value * col("n") < n_clusters * SAMPLES_PER_CLUSTER
            samples = (
                to_reassign.where(is_sample)
                .withColumn("n_clusters", n_clusters)
                .groupBy("shard")
            )
            centroids = samples.applyInArrow(
                lambda rows: kernels.fit_centroids(rows), kernels.CENTROIDS_SCHEMA
            )
            assign = partial(
                kernels.assign_clusters,
                overlap=settings.overlap,
                jitter=10.0 ** (level - 9),
            )
            reassigned = _apply_to_shard_chunks(
                to_reassign.drop("n"),
                centroids,
                oversized,
                assign,
                kernels.ASSIGNMENTS_SCHEMA,
            )
            candidates = reassigned.unionByName(
                lookup_join(assignments, oversized, ["shard"], "left_anti", counts="n")
            )
            next_assignments = keep(
                store(
                    top_n_per_group(
                        candidates, ["node"], ["detour", "shard"], settings.overlap
                    ).drop("rank")
                )
            )
        release(assignments)
        assignments = next_assignments
    ranked_shards = sort_array(collect_list(struct("detour", "shard")))["shard"]
    shards = store(assignments.groupBy("node").agg(ranked_shards.alias("shards")))
    release(assignments)
    return shards


def _explode_shards(nodes: DataFrame) -> DataFrame:
    return (
        nodes.withColumn("home", col("shards")[0])
        .withColumn("shard", explode("shards"))
        .drop("shards")
    )


def _shard_sizes(rows: DataFrame, above: int = 0) -> DataFrame:
    return store(
        rows.groupBy("shard").agg(F.count("*").alias("n")).where(col("n") > above)
    )


def _apply_to_shard_chunks(
    large_df: DataFrame,
    small_df: DataFrame,
    sizes: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to a salted cogroup on ``shard``.

    Each shard's ``large_df`` rows are split into chunks based on the row counts in ``sizes``, and its
    ``small_df`` rows are replicated to every chunk.
    """
    n_chunks = ceil(col("n") / VISITORS_PER_TASK)
    large_df = lookup_join(large_df, sizes, ["shard"], counts="n").withColumn(
        "piece", pmod(xxhash64("node"), n_chunks)
    )
    small_df = lookup_join(small_df, sizes, ["shard"]).withColumn(
        "piece", explode(sequence(lit(0), n_chunks - 1))
    )
    # The two sides of a cogroup must not share a column reference, or Spark prunes it from one of them.
    left, right = (
        df.toDF(*df.columns).groupBy("shard", "piece")
        for df in (large_df.drop("n"), small_df.drop("n"))
    )
    return left.cogroup(right).applyInArrow(
        lambda left_rows, right_rows: kernel(left_rows, right_rows), schema
    )
