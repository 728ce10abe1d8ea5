"""Distributed k-nearest-neighbour search over documents, without an all-pairs comparison.

A k-d tree built from a bounded sample partitions feature space into cells, and Spark groups documents by
cell. The neighbours within a document's own cell give an upper bound on the distance to its true neighbours,
and the document is then queried against exactly the cells within that radius. To handle skew, a cell with more
than ``ROWS_PER_TASK`` points or queries is sharded and every pair of point and query shards is searched
separately, so no task receives much more than that many of either.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallytrace.config import SEED
from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.ordering import top_n_per_group
from tallytrace.distributed.scratch import materialize
from tallytrace.functions.draws import random_uniform, random_sort_key
from tallytrace.kernels.nearest import (
    Split,
    build_tree,
    find_cells_within_radius,
    nearest_points,
)
from tallytrace.kernels.vectors import as_matrix

POINTS_PER_CELL = 256
SAMPLES_PER_CELL = 16
MAX_CELLS = 32768
ROWS_PER_TASK = 50_000

_PAIRS = pa.schema(
    {"doc_id": pa.string(), "neighbour_doc": pa.string(), "distance": pa.float64()}
)


def nearest_neighbours(matrix: DataFrame, k: int = 3, slack: float = 0.0) -> DataFrame:
    """Return each document's ``k`` nearest neighbours, excluding itself, ranked by Euclidean distance and id.

    With ``slack`` 0 the search is exact. Otherwise it prunes cells that can't improve a distance
    by more than a factor of ``1 + slack``. The reported distances are exact in both cases.
    """
    # Keep at most k + 1 documents per feature vector: further duplicates add no candidates and would skew one cell.
    points = materialize(
        top_n_per_group(
            matrix.select("doc_id", "features"), ["features"], ["doc_id"], k + 1
        )
    )
    sorted_ids = sort_array(collect_list("doc_id")).alias("ids")
    duplicate_groups = (
        points.groupBy("features").agg(sorted_ids).where(array_size("ids") > k)
    )
    duplicate_pairs = (
        lookup_join(matrix, duplicate_groups, ["features"])
        .where(col("doc_id") > get("ids", k))
        .select(
            "doc_id",
            explode(F.slice("ids", 1, k)).alias("neighbour_doc"),
            lit(0.0).alias("distance"),
        )
    )
    candidates = _search_candidate_cells(points.drop("rank"), k, slack).unionByName(
        duplicate_pairs
    )
    ranked = top_n_per_group(
        candidates.where("doc_id != neighbour_doc"),
        ["doc_id"],
        ["distance", "neighbour_doc"],
        k,
    )
    return ranked.select("doc_id", "rank", "neighbour_doc", "distance")


def _search_candidate_cells(points: DataFrame, k: int, slack: float) -> DataFrame:
    """For each point, return the ``k + 1`` nearest points in every cell that may contain one of its neighbours."""
    n_points = points.count()
    tree = _build_partition_tree(points, n_points)

    def route_to_cells(table: pa.Table, radius: np.ndarray) -> pa.Table:
        cell_ids, row_indices = zip(
            *find_cells_within_radius(tree, as_matrix(table["features"]), radius)
        )
        target_cells = pa.array(
            np.repeat(cell_ids, [len(indices) for indices in row_indices])
        )
        return (
            table.select(["doc_id", "features"])
            .take(np.concatenate(row_indices))
            .append_column("cell", target_cells)
        )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from route_to_cells(
                pa.table(batch), np.zeros(len(batch))
            ).to_batches()

    def route_queries(cell: pa.Table) -> pa.Table:
        features = as_matrix(cell["features"])
        radius = (
            nearest_points(features, features, k + 1)[1][:, k]
            if len(cell) > k
            else np.full(len(cell), np.inf)
        )
        return route_to_cells(cell, radius / (1 + slack))

    def search_cell(cell_queries: pa.Table, cell: pa.Table) -> pa.Table:
        if not len(cell_queries) or not len(cell):
            return _PAIRS.empty_table()
        cell = cell.sort_by("doc_id")
        indices, distances = nearest_points(
            as_matrix(cell_queries["features"]), as_matrix(cell["features"]), k + 1
        )
        query_ids = cell_queries["doc_id"].take(
            np.arange(len(cell_queries)).repeat(indices.shape[1])
        )
        neighbour_ids = cell["doc_id"].take(indices.ravel())
        return pa.table(
            {
                "doc_id": query_ids,
                "neighbour_doc": neighbour_ids,
                "distance": distances.ravel(),
            }
        )

    cell_schema = "doc_id string, features array<double>, cell bigint"
    cells = points.mapInArrow(assign_cells, cell_schema)
    if n_points <= ROWS_PER_TASK:
        queries = cells.groupBy("cell").applyInArrow(route_queries, cell_schema)
        group_keys = ["cell"]
    else:
        cells, point_shard_counts = _assign_shards(cells, "piece")
        queries, query_shard_counts = _assign_shards(
            cells.groupBy("cell", "piece").applyInArrow(route_queries, cell_schema),
            "salt",
        )
        cells = _replicate_to_shards(cells, query_shard_counts, "salt")
        queries = _replicate_to_shards(queries, point_shard_counts, "piece")
        group_keys = ["cell", "piece", "salt"]
    return (
        queries.groupBy(*group_keys)
        .cogroup(cells.groupBy(*group_keys))
        .applyInArrow(search_cell, from_arrow_schema(_PAIRS))
    )


def _assign_shards(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Add a per-cell shard id as column ``name``. Return the sharded rows and each cell's ``shards`` count."""
    df = materialize(df)
    n_shards = ceil(count("*") / ROWS_PER_TASK).alias("shards")
    # Safe to broadcast: the number of cells is bounded by the tree's sample size.
    counts = broadcast(materialize(df.groupBy("cell").agg(n_shards)))
    shard_id = pmod(random_sort_key(SEED, name, "doc_id"), col("shards"))
    return df.join(counts, "cell").withColumn(name, shard_id).drop("shards"), counts


def _replicate_to_shards(df: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    shard_ids = explode(sequence(lit(0), col("shards") - 1))
    return materialize(
        df.join(counts, "cell").withColumn(name, shard_ids).drop("shards")
    )


def _build_partition_tree(points: DataFrame, n_points: int) -> Split | int:
    """Build a k-d tree from a sample. Sampling only affects partitioning, and every cell contains a sampled point."""
    n_samples = SAMPLES_PER_CELL * min(n_points // POINTS_PER_CELL, MAX_CELLS)
    if not n_samples:
        return 0
    sample = points.where(
        random_uniform(SEED, "cells", "doc_id") < n_samples / n_points
    ).toArrow()
    return (
        build_tree(as_matrix(sample.sort_by("doc_id")["features"]), SAMPLES_PER_CELL)
        if len(sample)
        else 0
    )
