"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.scratch import materialize, scratch_scope
from tallytrace.sources.change_log import ChangeLog
from tallytrace.sources.sorted_files import Layout


class StreamJob(ABC):
    """A streaming query and the tables it maintains, all stored in one directory.

    A job restarted on the same directory resumes from its checkpoint.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limits: Thresholds = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.limits = limits

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start consuming ``streams``. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(self._transform(*streams)).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    @abstractmethod
    def _transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter:
        """Build the writer for the query's sink."""

    def _log(
        self, name: str, schema: StructType | str, key: Sequence[str], *layouts: Layout
    ) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.folder}/{name}", schema, key, layouts)


class PassThroughJob(StreamJob):
    """A job that upserts changed rows directly into one change log, without reading its existing rows."""

    @abstractmethod
    def _table(self) -> ChangeLog:
        """Return the change log that mirrors the streaming state."""

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        def process_batch(changes: DataFrame, batch_id: int) -> None:
            # A batch that was already written must still be evaluated, since that commits the streaming state.
            if not self._table().upsert(batch_id, changes):
                changes.write.format("noop").mode("append").save()

        return df.writeStream.outputMode("update").foreachBatch(process_batch)


class MergeJob(StreamJob):
    """A job that merges each micro-batch of changed rows into change logs, which makes replays idempotent."""

    @abstractmethod
    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Its intermediate tables are removed afterwards."""

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        # Materialize the batch to compute it once and move it out of the streaming session, where AQE is disabled.
        def process_batch(changes: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self._apply(materialize(changes, self.spark), batch_id)

        return df.writeStream.outputMode("update").foreachBatch(process_batch)
