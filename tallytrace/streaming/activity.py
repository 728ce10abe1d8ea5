"""Streaming jobs that monitor the posting rate of each run. Both consume clean lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    unix_seconds,
)

from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.distributed.scratch import materialize
from tallytrace.functions.aggregates import money_sum
from tallytrace.operators.chains import merge_episodes
from tallytrace.operators.graph import document_nodes
from tallytrace.sources.change_log import ChangeLog, scope_by_keys
from tallytrace.sources.sorted_files import Layout
from tallytrace.streaming.base import PassThroughJob, MergeJob
from tallytrace.streaming.layouts import (
    BLOCK_KEY,
    BY_DOCUMENT,
    BY_RUN,
    BY_TIME,
    UNDATED_BLOCK,
    time_block,
)

EPISODE_BLOCK_SECONDS = 300

# Sentinel block for episodes that reach a block boundary. No timestamp maps to it.
_CROSS_BLOCK_ID = UNDATED_BLOCK
_VOLUME_SCHEMA = "n_documents bigint, amount_sum decimal(28,2)"


class PostingDensity(PassThroughJob):
    """Maintains line counts, distinct document counts and amount totals per run and one-minute tumbling window."""

    def read(self) -> DataFrame:
        """Return the per-minute aggregates, with high-density minutes flagged."""
        return (
            self._table()
            .read()
            .withColumn(
                "high_density", col("n_documents") >= self.limits.dense_documents
            )
        )

    def _transform(self, lines: DataFrame) -> DataFrame:
        window_start = expr(
            "timestamp_seconds(floor(unix_seconds(datetime) / 60) * 60) AS window_start"
        )
        windowed_lines = lines.dropna(subset="datetime").select(
            "source_file", window_start, "doc_id", "amount"
        )
        # Streaming queries don't support distinct counts, so deduplicate documents per minute and count those.
        distinct_documents = windowed_lines.drop("amount").dropDuplicates()
        return (
            windowed_lines.drop("doc_id")
            .unionByName(distinct_documents, allowMissingColumns=True)
            .groupBy("source_file", "window_start")
            .agg(
                count_if(isnull("doc_id")).alias("n_lines"),
                count("doc_id").alias("n_documents"),
                money_sum("amount").alias("amount_sum"),
            )
        )

    def _table(self) -> ChangeLog:
        schema = f"source_file string, window_start timestamp, n_lines bigint, {_VOLUME_SCHEMA}"
        return self._log("minutes", schema, ["source_file", "window_start"])


class RapidEpisodes(MergeJob):
    """Maintains rapid posting episodes long enough to contain a chain. Late lines may extend, merge or split them.

    A changed document is moved from its old timestamp to its new one in a table of per-second volumes, and
    episodes are recomputed only for the time blocks it leaves or enters. Episodes at a block boundary, at most
    two per block, are stored in a separate table and merged into each run's cross-block episodes.
    """

    def read(self) -> DataFrame:
        """Return the current episodes."""
        return self._spells("episodes", BY_TIME).read().drop("block")

    def _transform(self, lines: DataFrame) -> DataFrame:
        documents = document_nodes(lines).dropna(subset="timestamp")
        block = time_block(unix_seconds("timestamp"), EPISODE_BLOCK_SECONDS)
        return documents.select(
            "doc_id", "source_file", block.alias("block"), "timestamp", "total_amount"
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        volume_key = (*BLOCK_KEY, "timestamp")
        schema = (
            f"source_file string, block bigint, timestamp timestamp, {_VOLUME_SCHEMA}"
        )
        document_log = self._log("documents", changes.schema, ["doc_id"], BY_DOCUMENT)
        volume_log = self._log("seconds", schema, volume_key, BY_TIME)

        previous_documents = document_log.read(
            scope_by_keys(changes, "doc_id"), before=batch_id
        )
        additions = changes.selectExpr(
            *volume_key, "1 AS n_documents", "total_amount AS amount_sum"
        )
        deltas = materialize(
            additions.union(
                previous_documents.selectExpr(*volume_key, "-1", "-total_amount")
            )
        )
        volumes = (
            volume_log.read(scope_by_keys(deltas, *volume_key), before=batch_id)
            .unionByName(deltas)
            .groupBy(*volume_key)
            .agg(
                F.sum("n_documents").alias("n_documents"),
                money_sum("amount_sum").alias("amount_sum"),
            )
        )
        blocks, *_ = run_concurrently(
            self.spark,
            [
                partial(materialize, deltas.select(*BLOCK_KEY).distinct()),
                partial(document_log.upsert, batch_id, changes),
                partial(volume_log.upsert, batch_id, volumes),
            ],
        )
        self._renew_episodes(
            blocks,
            volume_log.read(scope_by_keys(blocks, *BLOCK_KEY)).where("n_documents > 0"),
            batch_id,
        )

    def _renew_episodes(
        self, blocks: DataFrame, volumes: DataFrame, batch_id: int
    ) -> None:
        """Recompute the episodes that depend on ``blocks``, given all their non-empty per-second ``volumes``."""
        intervals = volumes.withColumns(
            dict.fromkeys(("start_time", "end_time"), col("timestamp"))
        )
        block_episodes = materialize(merge_episodes(intervals, BLOCK_KEY, self.limits))
        start_offset, end_offset = (
            unix_seconds(name) - col("block") for name in ("start_time", "end_time")
        )
        at_boundary = (
            least(start_offset, EPISODE_BLOCK_SECONDS - end_offset)
            < self.limits.rapid_gap_seconds
        )

        boundary_log = self._spells("edge_spells", BY_RUN)
        boundary_log.replace(
            batch_id,
            block_episodes.where(at_boundary),
            scope_by_keys(blocks, *BLOCK_KEY),
        )
        merged = merge_episodes(
            boundary_log.read(scope_by_keys(blocks, "source_file")),
            ["source_file"],
            self.limits,
        )
        candidates = block_episodes.where(~at_boundary).unionByName(
            merged.withColumn("block", lit(_CROSS_BLOCK_ID))
        )
        episodes = candidates.where(col("n_documents") > self.limits.min_chain_length)
        affected_blocks = blocks.withColumn(
            "block", explode(array("block", lit(_CROSS_BLOCK_ID)))
        )
        self._spells("episodes", BY_TIME).replace(
            batch_id, episodes, scope_by_keys(affected_blocks, *BLOCK_KEY)
        )

    def _spells(self, name: str, layout: Layout) -> ChangeLog:
        schema = f"source_file string, block bigint, start_time timestamp, end_time timestamp, {_VOLUME_SCHEMA}"
        return self._log(name, schema, [*BLOCK_KEY, "start_time"], layout)
