"""Merge-on-read upserts on plain Parquet: batches append changed rows, and reads return the latest version per key."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from tallytrace.distributed import filesystem
from tallytrace.distributed.joins import lookup_join
from tallytrace.sources.sorted_files import Layout, narrow_to, write_sorted

Scope = Callable[[DataFrame], DataFrame]

BATCHES_PER_SNAPSHOT = 32

_ENTRY_PATTERN = re.compile(r"entry=(changes|snapshot)_(-?\d+)_\w+")


@dataclass(frozen=True)
class _KeyScope:
    keys: DataFrame

    def __call__(self, rows: DataFrame) -> DataFrame:
        return lookup_join(rows, self.keys.distinct(), self.keys.columns, "left_semi")


class _Entry(NamedTuple):
    batch: int
    kind: str
    path: str


def everything(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unfiltered. This is the default scope, which matches all keys."""
    return rows


def scope_by_keys(keys_df: DataFrame, *columns: str) -> Scope:
    """Return a scope that selects the rows matching any row of ``keys_df`` on ``columns``."""
    return _KeyScope(keys_df.select(*columns))


class ChangeLog:
    """A single-writer keyed table, updated in batches with increasing IDs.

    Each batch is written to its own directory and committed with a completion marker, so interrupted
    batches are invisible to readers and retries are idempotent. Files are never deleted; a full
    snapshot every ``BATCHES_PER_SNAPSHOT`` batches lets readers skip older entries.

    A *scope* is a filter on key columns. It is applied before versions are merged, so reading a few
    keys doesn't shuffle the whole table. Rows are stored sorted by each of the ``layouts``. A scope from
    ``scope_by_keys`` that covers a layout's columns prunes the scan to the files and pages around its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        layouts: Sequence[Layout] = (),
    ) -> None:
        table_schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self._layouts = layouts
        self._columns = table_schema.names
        self._values = [name for name in table_schema.names if name not in key]
        self._stored_schema = (
            StructType(list(table_schema))
            .add("batch", "long")
            .add("withdrawn", "boolean")
        )

    def batches(self) -> list[int]:
        """Return the IDs of all committed batches in ascending order."""
        return sorted(
            entry.batch for entry in self._entries() if entry.kind == "changes"
        )

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if the log is empty."""
        return next((entry.batch for entry in self._entries()), None)

    def read(
        self,
        scope: Scope = everything,
        before: int | None = None,
        values: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the current rows within ``scope``, or their state prior to batch ``before``.

        Versions are merged as whole rows, so pass the required non-key columns as ``values`` to prune the rest.
        """
        values = self._values if values is None else values
        rows = self._scan(history := self._history(before), scope)
        if len(history) > 1:
            latest = max_by(struct("withdrawn", *values), "batch")
            rows = (
                rows.groupBy(*self.key)
                .agg(latest.alias("latest"))
                .select(*self.key, "latest.*")
            )
        return rows.where(~col("withdrawn")).select(
            *(name for name in self._columns if name in {*self.key, *values})
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows a batch inserted, updated or deleted. Deleted rows have ``withdrawn`` set."""
        entry = next(
            (entry for entry in self._entries(batch_id + 1) if entry.kind == "changes"),
            None,
        )
        if entry is None or entry.batch != batch_id:
            raise KeyError(f"{self.folder} has no batch {batch_id}")
        return self._scan([entry]).drop("batch")

    def upsert(self, batch_id: int, rows: DataFrame) -> bool:
        """Upsert ``rows``, one per key. Return False without evaluating them if the batch is already committed."""
        return self._append(batch_id, rows.withColumn("withdrawn", lit(False)))

    def amend(self, batch_id: int, rows: DataFrame, deletes_df: DataFrame) -> bool:
        """Upsert ``rows`` and tombstone ``deletes_df`` without looking up existing rows. Keys must not overlap."""
        upserts_df = rows.withColumn("withdrawn", lit(False))
        tombstones_df = deletes_df.withColumn("withdrawn", lit(True))
        return self._append(batch_id, upserts_df.unionByName(tombstones_df))

    def replace(
        self, batch_id: int, rows: DataFrame, scope: Scope = everything
    ) -> bool:
        """Replace all rows within ``scope`` with ``rows``. Unchanged rows are not rewritten."""
        if not (history := self._history(before=batch_id)):
            return self.upsert(batch_id, rows)
        version = struct("withdrawn", *self._values)
        is_new = col("batch") == batch_id
        old, new = (
            max_by(version, when(condition, col("batch")))
            for condition in (~is_new, is_new)
        )
        changes_df = (
            self._scan(history, scope)
            .unionByName(
                self._as_stored(rows.withColumn("withdrawn", lit(False)), batch_id)
            )
            .groupBy(*self.key)
            .agg(when(~old["withdrawn"], old).alias("old"), new.alias("new"))
            .where("new IS DISTINCT FROM old")
            .withColumn(
                "row", coalesce("new", col("old").withField("withdrawn", lit(True)))
            )
        )
        return self._append(batch_id, changes_df.select(*self.key, "row.*"))

    def _append(self, batch_id: int, changes_df: DataFrame) -> bool:
        history = self._history()
        if history and batch_id <= history[0].batch:
            if not any(
                entry.batch == batch_id for entry in self._entries(batch_id + 1)
            ):
                raise ValueError(
                    f"Batch {batch_id} comes too late: {self.folder} already has batch {history[0].batch}"
                )
            return False
        self._write("changes", batch_id, changes_df)
        if (
            sum(entry.kind == "changes" for entry in history) + 1
            >= BATCHES_PER_SNAPSHOT
        ):
            self._write(
                "snapshot", batch_id, self.read().withColumn("withdrawn", lit(False))
            )
        return True

    def _write(self, kind: str, batch_id: int, rows: DataFrame) -> None:
        path = f"{self.folder}/entry={kind}_{batch_id}_{uuid4().hex}"
        output_df = self._as_stored(rows, batch_id)
        if self._layouts:
            write_sorted(output_df, self._layouts, path)
        else:
            output_df.write.parquet(path)
        filesystem.mark_done(self.spark, path)

    def _as_stored(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return rows.withColumn("batch", lit(batch_id)).to(self._stored_schema)

    def _history(self, before: int | None = None) -> list[_Entry]:
        """Return the change sets since the latest snapshot, newest first, followed by that snapshot."""
        history = []
        for entry in self._entries(before):
            history.append(entry)
            if entry.kind == "snapshot":
                break
        return history

    def _entries(self, before: int | None = None) -> Iterator[_Entry]:
        """Yield committed snapshots and change sets, newest first. Completion markers are checked lazily."""
        matches = filter(
            None,
            map(_ENTRY_PATTERN.fullmatch, filesystem.entries(self.spark, self.folder)),
        )
        for entry in sorted(
            (_Entry(int(m[2]), m[1], f"{self.folder}/{m[0]}") for m in matches),
            reverse=True,
        ):
            if (before is None or entry.batch < before) and filesystem.is_done(
                self.spark, entry.path
            ):
                yield entry

    def _scan(self, entries: Sequence[_Entry], scope: Scope = everything) -> DataFrame:
        paths, predicate = [
            f"{entry.path}/layout=0" if self._layouts else entry.path
            for entry in entries
        ], lit(True)
        scope_columns = (
            set(scope.keys.columns)
            if isinstance(scope, _KeyScope) and entries
            else set()
        )
        if layout := next(
            (layout for layout in self._layouts if scope_columns.issuperset(layout)),
            None,
        ):
            paths, predicate = narrow_to(
                scope.keys, [entry.path for entry in entries], self._layouts, layout
            )
        else:
            paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._stored_schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        schema = StructType(list(self._stored_schema)).add("place", "binary")
        return scope(
            self.spark.read.schema(schema)
            .parquet(*paths)
            .where(predicate)
            .drop("place")
        )
