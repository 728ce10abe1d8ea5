"""Streaming jobs that raise, update and retract alerts. All consume clean lines."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, struct, unix_seconds

from tallytrace.distributed.scratch import materialize
from tallytrace.operators.cycles import cycle_roles
from tallytrace.operators.graph import DocumentGraph
from tallytrace.operators.lapping import lapping_matches
from tallytrace.sources.change_log import ChangeLog, Scope, scope_by_keys
from tallytrace.streaming.base import MergeJob
from tallytrace.streaming.layouts import BLOCK_KEY, BY_DOCUMENT, BY_TIME, time_block

LINK_KEY = ["doc_id", "vendor_id"]


def graph_to_stream(graph: DocumentGraph) -> DataFrame:
    """Union the documents and vendor links of a streaming graph into a single stream."""
    documents = graph.documents.select(struct("*").alias("document"))
    return documents.unionByName(
        graph.vendor_links.select(struct("*").alias("link")), allowMissingColumns=True
    )


def batch_to_graph(changes: DataFrame) -> DocumentGraph:
    """Split a micro-batch of ``graph_to_stream`` output back into documents and vendor links."""
    return DocumentGraph(
        *(
            changes.where(isnotnull(name)).select(f"{name}.*")
            for name in ("document", "link")
        )
    )


class VendorAlerts(MergeJob):
    """Base class for alerts on a pattern that ends at a vendor posting and looks back one time window.

    Streaming state tracks each document's total and timestamp, and a postings table is kept in sync with it.
    A new, updated or moved posting can only affect alerts up to one window later, so only those time blocks
    are recomputed. ``alerts().changes(batch_id)`` is the change feed of raised and retracted alerts.
    """

    @abstractmethod
    def alerts(self) -> ChangeLog:
        """Return the alert change log. Its key starts with the run, ``block`` and ``second`` where an alert ends."""

    @abstractmethod
    def _detect(self, postings: DataFrame) -> DataFrame:
        """Return the alerts detected in ``postings``."""

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts().read().drop("block", "second")

    def _transform(self, lines: DataFrame) -> DataFrame:
        graph = DocumentGraph.from_lines(lines)
        epoch_seconds = unix_seconds("timestamp").alias("second")
        documents = graph.documents.select(
            "doc_id", "source_file", epoch_seconds, "total_amount"
        )
        return graph_to_stream(
            DocumentGraph(documents, graph.vendor_links.drop("amount_sum"))
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        posting_log = self._update_postings(batch_to_graph(changes), batch_id)
        changed_blocks = materialize(
            posting_log.changes(batch_id)
            .dropna(subset="second")
            .select(*BLOCK_KEY)
            .distinct()
        )
        alert_scope = self._blocks_around(changed_blocks, [0, 1])
        postings = materialize(
            posting_log.read(self._blocks_around(changed_blocks, [-1, 0, 1]))
        )
        self.alerts().replace(
            batch_id, alert_scope(self._with_block(self._detect(postings))), alert_scope
        )

    def _update_postings(self, changes: DocumentGraph, batch_id: int) -> ChangeLog:
        links = changes.vendor_links
        documents = self._with_block(changes.documents)
        key = [*BLOCK_KEY, "second", *LINK_KEY]
        posting_log = self._log(
            "postings",
            links.join(documents, "doc_id").schema,
            key,
            BY_DOCUMENT,
            BY_TIME,
        )
        previous_links = materialize(
            posting_log.read(
                scope_by_keys(documents, "doc_id"), before=batch_id
            ).select(*links.columns)
        )
        postings = links.unionByName(
            previous_links.join(links, LINK_KEY, "left_anti")
        ).join(documents, "doc_id")
        posting_log.replace(batch_id, postings, scope_by_keys(previous_links, "doc_id"))
        return posting_log

    def _blocks_around(self, blocks: DataFrame, offsets: list[int]) -> Scope:
        """Return a scope covering ``blocks`` shifted by each of ``offsets``, measured in windows."""
        shifted = (
            col("block") + offset * self.limits.window_seconds for offset in offsets
        )
        return scope_by_keys(
            blocks.withColumn("block", explode(array(*shifted))), *BLOCK_KEY
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "block", time_block(col("second"), self.limits.window_seconds)
        )


class LappingAlerts(VendorAlerts):
    """Raises one alert per lapping document pair and vendor."""

    def alerts(self) -> ChangeLog:
        """Return the alert change log."""
        schema = """
            source_file string, second bigint, doc1 string, doc2 string, vendor string, amount1 decimal(28,2),
            amount2 decimal(28,2), amount_diff_ratio double, time_gap bigint, n_matches bigint, block bigint
        """
        return self._log(
            "alerts", schema, [*BLOCK_KEY, "second", "doc1", "doc2", "vendor"], BY_TIME
        )

    def _detect(self, postings: DataFrame) -> DataFrame:
        return lapping_matches(postings, self.limits)


class CircularAlerts(VendorAlerts):
    """Raises one alert per document and vendor that completes an A, B, A cycle."""

    def alerts(self) -> ChangeLog:
        """Return the alert change log."""
        schema = """
            source_file string, second bigint, end_doc string, cycle_vendor string, n_matches bigint,
            min_duration_seconds bigint, max_total_amount decimal(28,2), block bigint
        """
        return self._log(
            "alerts", schema, [*BLOCK_KEY, "second", "end_doc", "cycle_vendor"], BY_TIME
        )

    def _detect(self, postings: DataFrame) -> DataFrame:
        column_mapping = {
            "doc_id": "end_doc",
            "vendor_id": "cycle_vendor",
            "min_duration": "min_duration_seconds",
            "max_amount": "max_total_amount",
        }
        return (
            cycle_roles(postings, self.limits)
            .where(col("role") == "end")
            .withColumnsRenamed(column_mapping)
        )
