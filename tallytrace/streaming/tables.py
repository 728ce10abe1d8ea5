"""Streaming jobs that maintain the ledger's tables: lines, documents and the graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter

from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.distributed.scratch import materialize
from tallytrace.operators.graph import PropertyGraph, document_nodes
from tallytrace.operators.loading import (
    NODE_KEY,
    edge_ends,
    node_degrees,
    typed_edges,
    typed_nodes,
    unique_nodes,
    with_endpoint_check,
)
from tallytrace.schema import DOCUMENT_SCHEMA
from tallytrace.sources.change_log import ChangeLog, scope_by_keys
from tallytrace.sources.tables import SCHEMAS
from tallytrace.streaming.base import PassThroughJob, StreamJob, MergeJob
from tallytrace.streaming.layouts import BY_NODE


class LineArchive(StreamJob):
    """Appends a stream of lines (e.g. cleaned or extracted) to a Parquet table with exactly-once semantics."""

    _schema = None

    def read(self) -> DataFrame:
        """Return all archived lines. Spark's file sink log excludes files from uncommitted batches."""
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(f"{self.folder}/lines")

    def _transform(self, lines: DataFrame) -> DataFrame:
        self._schema = lines.schema
        return lines

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", f"{self.folder}/lines")


class DocumentNodes(PassThroughJob):
    """Maintains one node per document from a stream of clean lines. Each batch writes only changed nodes."""

    def read(self) -> DataFrame:
        """Return the documents aggregated from the lines received so far."""
        return self._table().read()

    def _transform(self, lines: DataFrame) -> DataFrame:
        return document_nodes(lines)

    def _table(self) -> ChangeLog:
        return self._log("documents", DOCUMENT_SCHEMA, ["doc_id"])


class GraphLoader(MergeJob):
    """Loads node and edge streams, buffering each edge until both of its endpoints exist.

    A pending edge is keyed by the id of a missing endpoint and is rechecked only when a node with that id arrives.
    """

    def graph(self) -> PropertyGraph:
        """Return the graph loaded so far."""
        return PropertyGraph(self._nodes().read(), self._edges().read())

    def waiting_edges(self) -> DataFrame:
        """Return the pending edges, which are still missing an endpoint."""
        return self._waiting().read().drop("node_id")

    def read(self) -> DataFrame:
        """Return each stored node with its out-degree and in-degree."""
        return node_degrees(self.graph())

    def _transform(self, nodes: DataFrame, edges: DataFrame) -> DataFrame:
        changed_nodes = unique_nodes(typed_nodes(nodes)).select(
            struct("*").alias("node")
        )
        new_edges = typed_edges(edges).select(struct("*").alias("edge"))
        return changed_nodes.unionByName(new_edges, allowMissingColumns=True)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        node_log = self._nodes()
        edge_log = self._edges()
        pending_log = self._waiting()
        new_nodes, new_edges = (
            changes.where(isnotnull(column)).select(f"{column}.*")
            for column in ("node", "edge")
        )
        node_log.upsert(batch_id, new_nodes)
        retry_scope = scope_by_keys(new_nodes, "node_id")
        edges = new_edges.unionByName(
            pending_log.read(retry_scope, before=batch_id).drop("node_id")
        )
        checked_edges = materialize(
            with_endpoint_check(
                edges, node_log.read(scope_by_keys(edge_ends(edges), *NODE_KEY))
            )
        )
        run_concurrently(
            self.spark,
            [
                lambda: edge_log.upsert(batch_id, checked_edges.where("resolved")),
                lambda: pending_log.replace(
                    batch_id, checked_edges.where("NOT resolved"), retry_scope
                ),
            ],
        )

    def _nodes(self) -> ChangeLog:
        return self._log("nodes", SCHEMAS["graph_nodes"], NODE_KEY, BY_NODE)

    def _edges(self) -> ChangeLog:
        return self._log("edges", SCHEMAS["graph_edges"], ["row_id"])

    def _waiting(self) -> ChangeLog:
        return self._log(
            "waiting",
            f"{SCHEMAS['graph_edges']}, node_id string",
            ["node_id", "row_id"],
            BY_NODE,
        )
