"""Streaming fraud scoring of documents as their lines arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lag,
    lead,
    lit,
    unix_seconds,
)

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.scratch import materialize
from tallytrace.ml.matrix import feature_vector
from tallytrace.ml.models import FraudModel
from tallytrace.operators import amounts, density
from tallytrace.operators.features import feature_table, compute_document_measures
from tallytrace.operators.graph import DocumentGraph
from tallytrace.sources.change_log import ChangeLog, Scope, scope_by_keys
from tallytrace.streaming.alerts import LINK_KEY, batch_to_graph, graph_to_stream
from tallytrace.streaming.base import MergeJob
from tallytrace.streaming.layouts import (
    BLOCK_KEY,
    BY_DOCUMENT,
    BY_RUN,
    BY_TIME,
    time_block,
)


class FraudScores(MergeJob):
    """Scores each document as its lines arrive, using features computed from the current state of its run.

    The detectors read only the time blocks with incoming documents, plus the nearest non-empty block on each side.
    Amount baselines come from moments stored per block. ``peaks`` must come from the model's training ledger,
    so that the lapping and density scores are on the same scale as in training.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FraudModel,
        peaks: dict[str, int],
        limits: Thresholds = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder, limits)
        self.model = model
        self.peaks = peaks

    def scores(self) -> ChangeLog:
        """Return the score change log. A batch's alerts are the rows of ``changes(batch_id)`` with ``alert`` set."""
        schema = """
            doc_id string, source_file string, timestamp timestamp, total_amount double,
            score double, alert boolean, scored_in_batch bigint
        """
        return self._log("scores", schema, ["doc_id"])

    def read(self) -> DataFrame:
        """Return the latest score for each document."""
        return self.scores().read()

    def _transform(self, lines: DataFrame) -> DataFrame:
        return graph_to_stream(DocumentGraph.from_lines(lines))

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        batch_graph = batch_to_graph(changes)
        limits = self.limits
        max_chain_seconds = limits.rapid_gap_seconds * limits.max_chain_length
        horizon_seconds = max(
            limits.window_seconds, *density.HORIZONS.values(), max_chain_seconds
        )
        incoming = batch_graph.documents.withColumn(
            "block", time_block(unix_seconds("timestamp"), horizon_seconds)
        )
        incoming_scope = scope_by_keys(incoming, "doc_id")
        document_log = self._log(
            "documents", incoming.schema, [*BLOCK_KEY, "doc_id"], BY_DOCUMENT, BY_TIME
        )
        link_log = self._log(
            "vendor_links", batch_graph.vendor_links.schema, LINK_KEY, BY_DOCUMENT
        )
        document_log.replace(batch_id, incoming, incoming_scope)
        link_log.upsert(batch_id, batch_graph.vendor_links)

        def load_graph(scope: Scope) -> DocumentGraph:
            documents = materialize(document_log.read(scope))
            return DocumentGraph(
                documents, link_log.read(scope_by_keys(documents, "doc_id"))
            )

        block_scope = scope_by_keys(document_log.changes(batch_id), *BLOCK_KEY)
        moments = self._update_moments(
            load_graph(block_scope), block_scope, batch_id
        ).read(scope_by_keys(incoming, "source_file"))
        moments = materialize(moments)
        context_graph = load_graph(
            scope_by_keys(_with_adjacent_blocks(incoming, moments), *BLOCK_KEY)
        )
        measures = compute_document_measures(
            context_graph, limits, amounts.Baselines.from_moments(moments)
        )
        features = feature_table(incoming_scope(measures), limits, self.peaks)
        scored = self.model.score(features.withColumn("features", feature_vector()))
        output_columns = {
            "alert": col("prediction") == 1,
            "scored_in_batch": lit(batch_id),
        }
        self.scores().upsert(batch_id, scored.withColumns(output_columns))

    def _update_moments(
        self, graph: DocumentGraph, scope: Scope, batch_id: int
    ) -> ChangeLog:
        moments = amounts.compute_partial_moments(
            graph.documents, graph.vendor_links.join(graph.documents, "doc_id"), "block"
        )
        log = self._log("moments", moments.schema, [*BLOCK_KEY, "vendor_id"], BY_RUN)
        log.replace(batch_id, moments, scope)
        return log


def _with_adjacent_blocks(incoming: DataFrame, moments: DataFrame) -> DataFrame:
    """Return the time blocks of the incoming documents, plus the nearest non-empty block on each side."""
    block_window = Window.partitionBy("source_file").orderBy("block")
    adjacent_blocks = array(
        lag("block").over(block_window), "block", lead("block").over(block_window)
    )
    blocks = scope_by_keys(incoming, *BLOCK_KEY)(
        moments.where(col("vendor_id").isNull()).withColumn("around", adjacent_blocks)
    )
    return materialize(
        blocks.select("source_file", explode(array_compact("around")).alias("block"))
    )
