"""Exact deduplication of an append-only Parquet table, using stateful streaming with built-in operators.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. Null is treated as empty.
"""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    pmod,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tallytrace.distributed import filesystem
from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.scratch import materialize, scratch_scope
from tallytrace.llm.documents import store
from tallytrace.llm.sieve import split_by_bloom_filter
from tallytrace.session import SETTINGS, session_settings

FILES_PER_BATCH = 8192
FILE_SLOTS = 1 << 15

_DOCUMENTS_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file string, row long>"
_VERDICTS_SCHEMA = f"digest binary, doc_id long, locator {_LOCATOR_TYPE}, first_id long, first {_LOCATOR_TYPE}, other_text string"
_STATE_STORE_CONF = {
    name: value for name, value in SETTINGS.items() if ".stateStore." in name
}
# Stop RocksDB from preallocating megabytes of disk for every partition, even nearly empty ones.
_STATE_STORE_CONF["spark.sql.streaming.stateStore.rocksdb.allowFAllocate"] = "false"

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally deduplicates the Parquet file or directory ``source``, whose files must be immutable.

    State is stored in RocksDB, checkpointed under ``folder``, and never expires. For each digest it holds the id
    and locator (file and row) of the first document seen, but no text. When digests match, both texts are fetched
    by locator and compared in full, so even a weak ``digest`` never merges different texts. Every join on a
    duplicate group is salted to spread large groups across many tasks.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def start(
        self, files_per_batch: int = FILES_PER_BATCH, **trigger: bool | str
    ) -> StreamingQuery:
        """Start or resume the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream.schema(_DOCUMENTS_SCHEMA).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Use a glob pattern so that the streaming source can also be a single file.
        parent, separator, name = self.source.rstrip("/").rpartition("/")
        stream = reader.parquet(f"{parent}{separator}{{{name}}}")
        new_rows = _with_locator(stream).select(
            self.digest(_normalize_whitespace()).alias("digest"), "doc_id", "locator"
        )

        sort_key = struct(current_timestamp(), isnull("doc_id"), "doc_id", "locator")
        state = (
            new_rows.withColumn("seniority", sort_key)
            .groupBy("digest")
            .agg(F.min("seniority").alias("first"))
        )
        updates = state.select(
            "digest",
            col("first.doc_id").alias("first_id"),
            col("first.locator").alias("first"),
        )
        writer = new_rows.unionByName(
            updates, allowMissingColumns=True
        ).writeStream.outputMode("update")
        with session_settings(self.spark, _STATE_STORE_CONF):
            writer = writer.foreachBatch(self._record).trigger(
                **(trigger or {"processingTime": "0 seconds"})
            )
            return writer.start(checkpointLocation=f"{self.folder}/state")

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Ingest all files added since the last run."""
        self.start(files_per_batch, availableNow=True).awaitTermination()

    def verdicts(self) -> DataFrame:
        """Read the per-row results: the ``first`` locator for the digest, and ``other_text`` on a hash collision."""
        paths = [f"{self.folder}/verdicts/{name}" for name in self._recorded()]
        return self.spark.read.schema(_VERDICTS_SCHEMA).parquet(*paths)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` for each ingested row.

        Exactly one row per duplicate group is kept, regardless of arrival order: the one with the smallest id
        (nulls last), with ties broken by locator. Duplicate rows are counted separately, and other source columns
        are ignored. Texts of any length are compared in full, and empty input produces empty output.
        """
        results = self.verdicts().withColumn("group", struct("first", "other_text"))
        canonical = F.min(
            struct(isnull("doc_id").alias("unnamed"), "doc_id", "locator")
        )
        groups = store(
            results.groupBy("group").agg(
                canonical.alias("keeper"), count("*").alias("group_size")
            )
        )
        is_kept = col("locator") == col("keeper.locator")
        return lookup_join(results, groups, ["group"], counts="group_size").select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "locator",
        )

    def _recorded(self, batch_glob: str = "*") -> list[str]:
        return filesystem.list_done_folders(
            self.spark, f"{self.folder}/verdicts", f"{batch_glob}-*"
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's results idempotently. The batch is always evaluated, because that commits its state."""
        with scratch_scope():
            df = materialize(batch_df, self.spark)
            if self._recorded(str(batch_id)):
                return
            new_rows = df.where(col("first").isNull()).drop("first_id", "first")
            first_seen = df.where(col("first").isNotNull()).drop("doc_id", "locator")
            joined_df = store(lookup_join(new_rows, first_seen, ["digest"]))
            candidates = joined_df.where(col("locator") != col("first")).select(
                "locator", "first"
            )
            path = f"{self.folder}/verdicts/{batch_id}-{uuid4().hex}"
            joined_df.join(
                self._compare_bytes(candidates), "locator", "left"
            ).write.parquet(path)
            filesystem.mark_done(self.spark, path)

    def _compare_bytes(self, candidates: DataFrame) -> DataFrame:
        """Return each candidate's ``locator``, and its text as ``other_text`` if it differs from the first one seen."""
        originals = (
            candidates.groupBy("first")
            .agg(count("*").alias("n_hits"))
            .withColumn("locator", col("first"))
        )
        texts = store(
            self._with_texts(
                store(candidates.unionByName(originals, allowMissingColumns=True))
            )
        )
        is_candidate = isnull("n_hits")
        first_texts = texts.where(~is_candidate).select(
            "first", "n_hits", col("text").alias("first_text")
        )
        pairs = lookup_join(
            texts.where(is_candidate).drop("n_hits"),
            first_texts,
            ["first"],
            counts="n_hits",
        )
        other_text = when(col("text") != col("first_text"), col("text"))
        return store(pairs.select("locator", other_text.alias("other_text")))

    def _with_texts(self, locators: DataFrame) -> DataFrame:
        """Add the normalized ``text`` for each ``locator``. Other texts are shuffled at most once and never stored."""
        slots = [
            slot
            for (slot,) in locators.select(_file_slot("locator.file"))
            .distinct()
            .collect()
        ]
        file_filter = _file_slot("_metadata.file_path").isin(slots)
        scan = (
            self.spark.read.schema(_DOCUMENTS_SCHEMA)
            .parquet(self.source)
            .where(file_filter)
        )
        texts = split_by_bloom_filter(_with_locator(scan), locators, "locator")[
            0
        ].select("locator", "text", lit(True).alias("found"))
        missing_row_error = raise_error(
            lit(f"A file of {self.source} was changed or removed after it was taken in")
        )
        text = when(col("found"), _normalize_whitespace()).otherwise(missing_row_error)
        return locators.join(texts, "locator", "left").select(
            *locators.columns, text.alias("text")
        )


def _with_locator(documents: DataFrame) -> DataFrame:
    locator = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )
    return documents.select("doc_id", "text", locator.alias("locator"))


def _file_slot(path_column: str) -> Column:
    """Hash a path into a bucket for file pruning, so the list collected to the driver is bounded for any file count."""
    return pmod(xxhash64(path_column), lit(FILE_SLOTS))


def _normalize_whitespace() -> Column:
    return regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")
