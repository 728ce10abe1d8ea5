"""Document ordering within each run: by timestamp with nulls last, breaking ties by id.

The data can be heavily skewed towards one run, or even one second of a run. Documents are therefore indexed
once with a distributed sort, and window operations over neighbouring rows run on blocks of that index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lead, lit, unix_seconds

from tallytrace.distributed.ordering import (
    WindowStep,
    apply_window_in_blocks,
    with_row_index,
)
from tallytrace.schema import TEMPORAL_EDGE


def build_timeline(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each document's id, run, epoch ``second`` and sort ``position``, plus the columns in ``keep``."""
    with_seconds = documents.select(
        "doc_id", "source_file", unix_seconds("timestamp").alias("second"), *keep
    )
    return with_row_index(
        with_seconds, ["source_file", asc_nulls_last("second"), "doc_id"]
    )


def apply_run_window(
    timeline: DataFrame, step: WindowStep, *, before: int = 0, after: int = 0
) -> DataFrame:
    """Apply a window ``step`` that reads up to ``before`` preceding and ``after`` following rows within each run."""
    return apply_window_in_blocks(
        timeline, ["source_file"], "position", step, before=before, after=after
    )


def seconds_until(offset: int, window: WindowSpec) -> Column:
    """Return the seconds until the document ``offset`` rows ahead; null if that row or either timestamp is missing."""
    return lead("second", offset).over(window) - col("second")


def temporal_edges(documents: DataFrame) -> DataFrame:
    """Build an edge from each document to the next in its run; the time delta is null if either timestamp is null."""

    def with_successor(timeline: DataFrame, window: WindowSpec) -> DataFrame:
        return timeline.withColumns(
            {"end_doc": lead("doc_id").over(window), "gap": seconds_until(1, window)}
        )

    return (
        apply_run_window(build_timeline(documents), with_successor, after=1)
        .where(col("end_doc").isNotNull())
        .select(
            col("doc_id").alias("start_doc"),
            "end_doc",
            lit(TEMPORAL_EDGE).alias("edge_type"),
            col("gap").cast("double").alias("time_delta_seconds"),
            "source_file",
        )
    )


def with_gaps(timeline: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the seconds since the previous document and until the next, defaulting to 0. Used as a ``WindowStep``."""
    gaps = {
        "time_from_prev": -seconds_until(-1, window),
        "time_to_next": seconds_until(1, window),
    }
    return timeline.withColumns(
        {name: coalesce(gap.cast("double"), lit(0.0)) for name, gap in gaps.items()}
    )
