"""Rapid chains: consecutive documents entered faster than a person could type them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    make_interval,
    sequence,
    session_window,
    struct,
    unix_seconds,
    when,
)

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.ordering import top_n_per_group
from tallytrace.functions.aggregates import money_sum
from tallytrace.operators.timeline import (
    apply_run_window,
    build_timeline,
    seconds_until,
)

CHAIN_COLUMNS = ("start_doc", "chain_length", "chain_docs", "total_seconds")
CHAIN_FEATURES = ("max_chain_length", "chain_count", "min_chain_seconds")


def rapid_chains(documents: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Return every chain within the length limits, including overlapping and nested chains."""
    return _find_chains(documents, limits).select("source_file", *CHAIN_COLUMNS)


def longest_chains(
    documents: DataFrame, per_run: int = 100, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the ``per_run`` longest chains of each run, breaking ties by earliest position."""
    ranked = top_n_per_group(
        _find_chains(documents, limits),
        ["source_file"],
        [desc("chain_length"), "position"],
        per_run,
    )
    return ranked.select("source_file", "rank", *CHAIN_COLUMNS)


def chain_features(documents: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Compute the maximum chain length, chain count and minimum chain duration for each document in a chain."""
    max_length = limits.max_chain_length
    features = apply_run_window(
        build_timeline(documents),
        partial(with_chains, limits=limits),
        before=max_length,
        after=max_length,
    )
    return features.where(col("chain_count") > 0).select("doc_id", *CHAIN_FEATURES)


def with_chains(
    timeline: DataFrame, run: WindowSpec, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Add ``CHAIN_FEATURES`` and ``chains_started`` over the ``run`` window; all are 0 for a document in no chain.

    Chains are counted without being enumerated. A document with ``back`` rapid gaps before it and ``ahead``
    after it belongs to min(back, h) + min(ahead, h) - h + 1 chains of length h. The minimum duration always
    comes from a minimum-length chain, since every longer chain contains one.
    """
    min_length = limits.min_chain_length
    max_length = limits.max_chain_length
    count_terms = (
        f"greatest(least(back, {h}) + least(ahead, {h}) - {h - 1}, 0)"
        for h in range(min_length, max_length + 1)
    )
    feature_exprs = {
        "max_chain_length": f"if(back + ahead >= {min_length}, least(back + ahead, {max_length}), 0)",
        "chain_count": " + ".join(count_terms),
        "min_chain_seconds": "coalesce(quickest, 0)",
        "chains_started": f"greatest(ahead - {min_length - 1}, 0)",
    }
    shortest_chain_seconds = when(
        col("ahead") >= min_length, seconds_until(min_length, run)
    )
    return (
        timeline.withColumns(
            {
                "back": _count_rapid_gaps(-1, run, limits),
                "ahead": _count_rapid_gaps(1, run, limits),
            }
        )
        .withColumn(
            "quickest",
            F.min(shortest_chain_seconds).over(run.rowsBetween(-min_length, 0)),
        )
        .withColumns({name: expr(sql) for name, sql in feature_exprs.items()})
        .drop("back", "ahead", "quickest")
    )


def features_from_chains(chains: DataFrame) -> DataFrame:
    """Compute ``CHAIN_FEATURES`` from the given chains only, such as a shortlist."""
    return (
        chains.withColumn("doc_id", explode("chain_docs"))
        .groupBy("doc_id")
        .agg(
            F.max("chain_length").alias("max_chain_length"),
            count("*").alias("chain_count"),
            F.min("total_seconds").alias("min_chain_seconds"),
        )
    )


def merge_episodes(
    intervals: DataFrame, group_cols: Sequence[str], limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Sessionize posting intervals by ``group_cols``, merging those at most ``rapid_gap_seconds`` apart.

    Each interval has ``start_time``, ``end_time``, ``n_documents`` and ``amount_sum``, and may be a single second.
    """
    # Times are whole seconds, so subtracting half a second turns an inclusive bound into an exclusive one.
    session_gap = (
        unix_seconds("end_time")
        - unix_seconds("start_time")
        + limits.rapid_gap_seconds
        - 0.5
    )
    return (
        intervals.groupBy(
            *group_cols, session_window("start_time", make_interval(secs=session_gap))
        )
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_documents").alias("n_documents"),
            money_sum("amount_sum").alias("amount_sum"),
        )
        .drop("session_window")
    )


def _find_chains(documents: DataFrame, limits: Thresholds) -> DataFrame:
    def with_path(timeline: DataFrame, run: WindowSpec) -> DataFrame:
        path = collect_list(struct("doc_id", "second")).over(
            run.rowsBetween(0, limits.max_chain_length)
        )
        return timeline.withColumns(
            {"ahead": _count_rapid_gaps(1, run, limits).cast("int"), "path": path}
        )

    length = col("chain_length")
    return (
        apply_run_window(
            build_timeline(documents), with_path, after=limits.max_chain_length
        )
        .where(col("ahead") >= limits.min_chain_length)
        .withColumn(
            "chain_length", explode(sequence(lit(limits.min_chain_length), "ahead"))
        )
        .select(
            "source_file",
            "position",
            col("doc_id").alias("start_doc"),
            length.cast("bigint"),
            F.slice("path.doc_id", 1, length + 1).alias("chain_docs"),
            (col("path.second")[length] - col("second")).alias("total_seconds"),
        )
    )


def _count_rapid_gaps(direction: int, run: WindowSpec, limits: Thresholds) -> Column:
    """Count consecutive rapid gaps forward (1) or backward (-1) from a document, capped at ``max_chain_length``."""
    max_length = limits.max_chain_length
    signed_position = direction * col("position")
    is_rapid = F.abs(seconds_until(direction, run)) < limits.rapid_gap_seconds
    frame = run.rowsBetween(*sorted((0, direction * (max_length - 1))))
    first_break = F.min(when(is_rapid, None).otherwise(signed_position)).over(frame)
    return coalesce(first_break - signed_position, lit(max_length))
