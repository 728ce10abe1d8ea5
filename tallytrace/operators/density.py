"""Detectors for unusually high document volume in a short time."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    timestamp_seconds,
    when,
)

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.ordering import apply_window_in_blocks
from tallytrace.distributed.scratch import materialize
from tallytrace.operators.timeline import apply_run_window, build_timeline
from tallytrace.schema import TOTAL_AMOUNT

# The two density metrics: their horizon in seconds and their weight in the density score.
HORIZONS = {"density_1min": 60, "density_5min": 300}
WEIGHTS = {"density_1min": 0.6, "density_5min": 0.4}


def with_densities(
    timeline: DataFrame, run: WindowSpec, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Add counts of how many of the next ``density_lookahead`` documents in ``run`` fall within each horizon."""
    dated_position = when(col("second").isNotNull(), col("position"))

    def count_within(horizon: int) -> Column:
        max_position = F.max(dated_position).over(
            run.orderBy("second").rangeBetween(Window.unboundedPreceding, horizon)
        )
        return least(
            coalesce(max_position - dated_position, lit(0)),
            lit(limits.density_lookahead),
        )

    return timeline.withColumns(
        {name: count_within(horizon) for name, horizon in HORIZONS.items()}
    )


def density_score(max_densities: dict[str, int]) -> Column:
    """Return a score from 0 to 1: the weighted sum of the densities, each normalized by ``max_densities``."""
    return F.round(
        sum(
            weight * col(name) / (max_densities[name] or 1)
            for name, weight in WEIGHTS.items()
        ),
        4,
    )


def is_dense(limits: Thresholds = DEFAULTS) -> Column:
    """Return whether a document is followed by a burst within one minute."""
    return col("density_1min") >= limits.dense_documents


def document_densities(
    documents: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute both density metrics for every document."""
    add_densities = partial(with_densities, limits=limits)
    return apply_run_window(
        build_timeline(documents), add_densities, after=limits.density_lookahead
    ).select("doc_id", *HORIZONS)


def transaction_density(
    documents: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute the densities, density score and burst flag for every document."""
    densities = materialize(document_densities(documents, limits))
    max_densities = (
        densities.agg(*(F.max(name).alias(name) for name in HORIZONS)).first().asDict()
    )
    return densities.withColumns(
        {
            "density_score": density_score(max_densities),
            "high_density": is_dense(limits),
        }
    )


def vendor_bursts(postings: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Return every window that starts at a vendor's document and contains a burst of documents for that vendor.

    Documents are pre-aggregated by second, so the sliding window covers at most one row per second.
    """

    def with_window_totals(df: DataFrame, time_window: WindowSpec) -> DataFrame:
        burst_window = time_window.rangeBetween(0, limits.burst_seconds)
        return df.withColumns(
            {
                name: F.sum(name).over(burst_window)
                for name in ("n_documents", "amount_sum")
            }
        )

    vendor_key = ["source_file", "vendor_id"]
    totals_by_second = (
        postings.where(col("second").isNotNull())
        .groupBy(*vendor_key, "second")
        .agg(count("*").alias("n_documents"), F.sum("total_amount").alias("amount_sum"))
    )
    return (
        apply_window_in_blocks(
            totals_by_second,
            vendor_key,
            "second",
            with_window_totals,
            after=limits.burst_seconds,
        )
        .where(col("n_documents") >= limits.burst_documents)
        .select(
            *vendor_key,
            timestamp_seconds("second").alias("window_start"),
            "n_documents",
            col("amount_sum").cast(TOTAL_AMOUNT),
        )
    )
