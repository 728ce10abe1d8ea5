"""Tables into which deliveries are incrementally merged, with batch IDs starting at 0.

Replaying a batch or retrying an interrupted one is idempotent: a change log commits each batch ID only once.
"""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, struct, unix_seconds
from pyspark.sql.types import StructType

from tallytrace.distributed.scratch import materialize, scratch_scope
from tallytrace.operators.graph import (
    finalize_aggregates,
    to_partial_aggregates,
    merge_partial_aggregates,
)
from tallytrace.operators.loading import NODE_KEY, typed_nodes
from tallytrace.operators.timeline import temporal_edges
from tallytrace.schema import DOCUMENT_COLUMNS, ENTITY_LABELS
from tallytrace.sources.change_log import ChangeLog, scope_by_keys
from tallytrace.streaming.inbox import filter_new_rows
from tallytrace.streaming.layouts import (
    BLOCK_KEY,
    BY_DOCUMENT,
    BY_NODE,
    BY_TIME,
    time_block,
)

LINK_BLOCK_SECONDS = 300


class IngestionTracker:
    """Tracks which rows of a growing table belong to each batch, so that every ``row_id`` is merged exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = ChangeLog(spark, f"{folder}/receipts", "row_id bigint", ["row_id"])

    def outstanding(
        self,
        df: DataFrame,
        split_deliveries: Callable[[DataFrame], Iterable[DataFrame]],
        last_merged_id: int | None,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the ID and rows of each batch after ``last_merged_id``. Merge each before requesting the next.

        An interrupted batch is yielded again with the same rows. Rows not yet assigned to a batch
        follow, split into batches by ``split_deliveries``.
        """
        if (last_id := self._log.last_batch()) is not None:
            if last_id != last_merged_id:
                yield last_id, df.join(
                    self._log.changes(last_id), "row_id", "left_semi"
                )
            df = materialize(filter_new_rows(df, self._log.read()))
        for batch_id, delivery in enumerate(
            split_deliveries(df), start=0 if last_id is None else last_id + 1
        ):
            self._log.upsert(batch_id, delivery)
            yield batch_id, delivery


class EntityStore:
    """Stores vendor, account and material nodes.

    A node's name comes from its last row in its latest delivery, even if that name is null.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "node_label string, node_id string, name string, first_delivery int, last_delivery int, row_id bigint"
        self._nodes = ChangeLog(
            spark, f"{folder}/entities", schema, NODE_KEY, [BY_NODE]
        )

    def last_batch(self) -> int | None:
        """Return the ID of the latest merged batch."""
        return self._nodes.last_batch()

    def merge(self, batch_id: int, raw_nodes: DataFrame) -> None:
        """Upsert entity nodes: insert new keys, and update existing names unless the stored row is newer."""
        incoming = typed_nodes(
            raw_nodes.where(
                col("node_label").isin(*ENTITY_LABELS) & (col("node_id") != "")
            )
        )
        delivery_exprs = (
            "delivery_no AS first_delivery",
            "delivery_no AS last_delivery",
        )
        latest = F.max(struct("last_delivery", "row_id", "name")).alias("latest")
        with scratch_scope():
            merged = (
                incoming.selectExpr(*NODE_KEY, "name", *delivery_exprs, "row_id")
                .unionByName(
                    self._nodes.read(
                        scope_by_keys(incoming, *NODE_KEY), before=batch_id
                    )
                )
                .groupBy(*NODE_KEY)
                .agg(F.min("first_delivery").alias("first_delivery"), latest)
            )
            self._nodes.upsert(
                batch_id, merged.select(*NODE_KEY, "first_delivery", "latest.*")
            )

    def read(self) -> DataFrame:
        """Return each node with the first and last delivery it appeared in."""
        return self._nodes.read().drop("row_id")


class DocumentStore:
    """Stores documents and their temporal edges, built incrementally from clean lines matching ``line_schema``.

    A batch's lines are merged with the stored partial aggregates of their documents only, and edges are
    recomputed only for the time blocks those documents enter or leave. Earlier lines are never read again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, line_schema: StructType
    ) -> None:
        agg_schema = self._with_block(
            merge_partial_aggregates(
                to_partial_aggregates(spark.createDataFrame([], line_schema))
            )
        ).schema
        edge_schema = "source_file string, block bigint, start_doc string, end_doc string, time_delta_seconds double"
        self._tallies = ChangeLog(
            spark,
            f"{folder}/documents",
            agg_schema,
            [*BLOCK_KEY, "doc_id"],
            [BY_DOCUMENT, BY_TIME],
        )
        self._links = ChangeLog(
            spark,
            f"{folder}/time_links",
            edge_schema,
            [*BLOCK_KEY, "start_doc"],
            [BY_TIME],
        )

    def last_batch(self) -> int | None:
        """Return the ID of the latest fully merged batch."""
        return self._links.last_batch()

    def merge(self, batch_id: int, lines: DataFrame) -> None:
        """Merge one batch of clean lines into the stored documents and edges."""
        with scratch_scope():
            incoming = materialize(
                merge_partial_aggregates(to_partial_aggregates(lines))
            )
            existing = materialize(
                self._tallies.read(scope_by_keys(incoming, "doc_id"), before=batch_id)
            )
            updates, inserts = (
                incoming.join(existing.select("doc_id"), "doc_id", how)
                for how in ("left_semi", "left_anti")
            )
            merged = self._with_block(
                merge_partial_aggregates(
                    updates.unionByName(self._as_tallies(existing))
                )
            )
            deletes = existing.join(merged, self._tallies.key, "left_anti")
            self._tallies.amend(
                batch_id, self._with_block(inserts).unionByName(merged), deletes
            )

            block_scope = scope_by_keys(self._tallies.changes(batch_id), *BLOCK_KEY)
            documents = self._tallies.read(block_scope, values=["timestamp"])
            edges = temporal_edges(
                documents.withColumn("source_file", struct(*BLOCK_KEY))
            )
            self._links.replace(
                batch_id,
                edges.select("source_file.*", *edges.drop("source_file").columns),
                block_scope,
            )

    def read(self) -> DataFrame:
        """Return each document with the next document in its run and the time delta between them.

        The last document of a block links to the first document of the next block.
        """
        aggregates = self._tallies.read()
        sort_key = struct(unix_seconds("timestamp").alias("second"), "doc_id")
        cross_block_edges = (
            self._tallies.read(values=["timestamp"])
            .groupBy(*BLOCK_KEY)
            .agg(F.min(sort_key).alias("head"), F.max(sort_key).alias("tail"))
            .withColumn(
                "next",
                lead("head").over(Window.partitionBy("source_file").orderBy("block")),
            )
            .selectExpr(
                "tail.doc_id",
                "next.doc_id AS next_doc",
                "double(next.second - tail.second)",
            )
        )
        edges = (
            self._links.read()
            .drop(*BLOCK_KEY)
            .union(cross_block_edges)
            .toDF("doc_id", "next_doc", "time_delta_seconds")
        )
        return (
            finalize_aggregates(self._as_tallies(aggregates))
            .select(*DOCUMENT_COLUMNS)
            .join(edges, "doc_id", "left")
        )

    @staticmethod
    def _with_block(aggregates: DataFrame) -> DataFrame:
        block = time_block(unix_seconds("timestamp"), LINK_BLOCK_SECONDS)
        renamed = aggregates.withColumnRenamed("source_file", "first_file")
        return renamed.withColumns(
            {"source_file": col("first_file.value"), "block": block}
        )

    @staticmethod
    def _as_tallies(stored_rows: DataFrame) -> DataFrame:
        return stored_rows.drop(*BLOCK_KEY).withColumnRenamed(
            "first_file", "source_file"
        )
