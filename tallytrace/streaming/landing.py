"""Incremental ingestion from a landing zone. Each file is loaded exactly once and tracked in a file register."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tallytrace.distributed import filesystem
from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.distributed.filesystem import FileInfo
from tallytrace.distributed.scratch import scratch_scope
from tallytrace.functions.aggregates import count_sum, money_sum
from tallytrace.functions.parsing import parse_amount
from tallytrace.sources import exports
from tallytrace.sources.landing import DICTIONARY_FILE
from tallytrace.sources.tables import SCHEMAS, read_table, write_table


@dataclass(frozen=True)
class LandingZone:
    """Ingests files from ``source``, which must be complete on arrival, and stores their records under ``folder``.

    Spark's file stream source skips empty files and names starting with a dot or an underscore, so the directory
    listing is compared with the register instead. Each batch writes its tables and register entries to its own
    directory, which is only visible once marked done, so an interruption never loses or duplicates data.
    Files are identified by name: changes or deletions after ingestion are ignored. Run one loader at a time.
    """

    spark: SparkSession
    source: str
    folder: str
    files_per_batch: int = 10_000

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Ingest new files every ``interval`` until the returned query is stopped."""
        rate_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = rate_stream.writeStream.foreachBatch(
            lambda *_: self.catch_up()
        ).trigger(processingTime=interval)
        return writer.start(checkpointLocation=f"{self.folder}/ticks/{uuid4().hex}")

    def catch_up(self) -> DataFrame:
        """Ingest all files not yet in the register, and return the updated register."""
        source_files = {
            file.name: file for file in filesystem.list_files(self.spark, self.source)
        }
        pending_files = exports.build_file_listing(
            self.spark, list(source_files.values())
        ).join(self.register(), "file_name", "left_anti")
        for names in batched(
            sorted(row.file_name for row in pending_files.collect()),
            self.files_per_batch,
        ):
            with scratch_scope():
                self._load([source_files[name] for name in names])
        return self.register()

    def register(self) -> DataFrame:
        """Return each ingested file's kind, size, stored and quarantined record counts, and total amount."""
        return self.table("file_register")

    def table(self, name: str) -> DataFrame:
        """Read ``ledger_lines``, ``fraud_explanations``, ``column_information`` or ``quarantine`` from all batches."""
        batch_dirs = filesystem.list_done_folders(self.spark, f"{self.folder}/batches")
        paths = (
            f"{self.folder}/batches/{batch_dir}/{name}.parquet"
            for batch_dir in batch_dirs
        )
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def _load(self, files: Sequence[FileInfo]) -> None:
        batch_dir = f"{self.folder}/batches/{uuid4().hex}"
        (row_id_offset,) = (
            self.register().agg(count_sum(col("n_stored") + col("n_set_aside"))).first()
        )

        def store_lines() -> None:
            lines = exports.read_lines(self.spark, files)
            exports.store_lines(
                lines.withColumn("row_id", col("row_id") + row_id_offset), batch_dir
            )

        run_concurrently(
            self.spark,
            [
                store_lines,
                partial(exports.store_annotations, self.spark, files, batch_dir),
            ],
        )
        quarantine_tables = [
            exports.read_quarantine(self.spark, batch_dir, name)
            for name in exports.QUARANTINED_TABLES
        ]
        write_table(reduce(DataFrame.union, quarantine_tables), batch_dir, "quarantine")
        write_table(self._account_for(files, batch_dir), batch_dir, "file_register")
        filesystem.mark_done(self.spark, batch_dir)

    def _account_for(self, files: Sequence[FileInfo], batch_dir: str) -> DataFrame:
        """Build a batch's register entries by reading back and aggregating the tables it wrote."""
        read_batch_table = partial(read_table, self.spark, batch_dir)
        stored_flag = lit(1).alias("stored")
        file_name = col("source_file").alias("file_name")
        amount = parse_amount(col("betrag_hauswaehr")).alias("amount")
        entries = [
            exports.build_file_listing(self.spark, files),
            read_batch_table("ledger_lines").select(file_name, stored_flag, amount),
            read_batch_table("fraud_explanations").select(
                col("expls_file").alias("file_name"), stored_flag
            ),
            read_batch_table("column_information").select(
                lit(DICTIONARY_FILE).alias("file_name"), stored_flag
            ),
            read_batch_table("quarantine").select(file_name, lit(1).alias("set_aside")),
        ]
        counts = (
            count(outcome).alias(f"n_{outcome}") for outcome in ("stored", "set_aside")
        )
        by_file = reduce(
            lambda left, right: left.unionByName(right, True), entries
        ).groupBy("file_name")
        return entries[0].join(
            by_file.agg(*counts, money_sum("amount").alias("amount_sum")), "file_name"
        )
