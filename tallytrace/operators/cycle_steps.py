"""Count A, B, A vendor sequences without enumerating pairs.

A *cell* is the postings of one vendor in one second. Time is split into window-sized blocks, so a match
lies within a two-block *segment*: its start's block (the early half) and the next block (the late half).
A vendor's segment is a list of *steps*: its own cells, and the gaps between them, which hold other vendors'
postings. Every count, minimum and maximum is a running aggregate over the steps. Each cell yields about four steps.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline_outer,
    map_from_entries,
    struct,
)

from tallytrace.distributed.joins import lookup_join, spread
from tallytrace.functions.aggregates import top_two_values
from tallytrace.functions.keys import block_start

VENDOR_KEY = ("source_file", "vendor_id")
SEGMENT_KEY = ("block", *VENDOR_KEY)

# The aggregate function that combines each metric across sets of partners.
AGGREGATIONS = {"partners": "sum", "duration": "min", "amount": "max"}


def vendor_steps(cells: DataFrame, window_seconds: int) -> DataFrame:
    """Split each segment into steps, from the vendor's first cell to its last. No step spans both halves.

    A step covers ``second`` to ``last_second``. ``edges``, ``top`` and ``least_doc`` come from the vendor's
    cell and are null in a gap. ``other_edges`` and ``other_top`` aggregate all other vendors, or are null if none.
    """
    cell_block = block_start(col("second"), window_seconds)
    segment_block = explode(array(cell_block, cell_block - window_seconds))
    timelines = (
        cells.groupBy("source_file", "second")
        .agg(F.sum("edges").alias("volume"), top_two_values(col("top")).alias("tops"))
        .withColumn("block", segment_block)
        .groupBy("source_file", "block")
        .agg(
            expr(
                "sort_array(collect_list(struct(second, volume, tops[0] best, get(tops, 1) runner_up))) AS busy"
            )
        )
        .selectExpr(
            "source_file",
            "block",
            *(
                f"busy.{name} AS {name}s"
                for name in ("second", "volume", "best", "runner_up")
            ),
            f"size(filter(busy, moment -> moment.second < block + {window_seconds})) AS first_late",
        )
    )
    cells_by_second = map_from_entries(
        collect_list(struct("second", struct("edges", "top", "least_doc")))
    )
    segments = (
        cells.withColumn("block", segment_block)
        .groupBy(*SEGMENT_KEY)
        .agg(
            cells_by_second.alias("own"),
            F.min("second").alias("since"),
            F.max("second").alias("until"),
        )
        .where(f"since < block + {window_seconds} AND until > since + 1")
    )
    cell_indices_sql = (
        "transform(map_keys(own), second -> int(array_position(seconds, second)) - 1)"
    )
    boundaries_sql = """sort_array(array_distinct(
        concat(places, transform(places, place -> place + 1), array(least(first_late, array_max(places))))
    ))"""
    steps_sql = """transform(
        zip_with(slice(cuts, 1, size(cuts) - 1), slice(cuts, 2, size(cuts)), (start, stop) -> named_struct(
            'start', start, 'length', stop - start, 'cell', own[seconds[start]]
        )),
        step -> struct(
            seconds[step.start] AS second, seconds[step.start + step.length - 1] AS last_second,
            step.cell.edges AS edges, step.cell.top AS top, step.cell.least_doc AS least_doc,
            aggregate(slice(volumes, step.start + 1, step.length), -coalesce(step.cell.edges, 0), (a, b) -> a + b)
                AS other_edges,
            if(step.cell.top = bests[step.start], runner_ups[step.start],
               array_max(slice(bests, step.start + 1, step.length))) AS other_top
        )
    )"""
    return (
        lookup_join(segments, timelines, ["source_file", "block"])
        .withColumn("places", expr(cell_indices_sql))
        .withColumn("cuts", expr(boundaries_sql))
        .selectExpr(*SEGMENT_KEY, f"{steps_sql} AS steps")
        # Repartition before exploding the arrays so the windows over their steps need no further shuffle.
        .transform(spread, SEGMENT_KEY)
        .select(*SEGMENT_KEY, inline_outer("steps"))
        .withColumns(
            {
                "early": expr(f"second < block + {window_seconds}"),
                "other_edges": expr("nullif(other_edges, 0)"),
            }
        )
    )


def aggregate_step_partners(steps: DataFrame, window_seconds: int) -> DataFrame:
    """Compute ``<role>_<metric>`` per step: ``AGGREGATIONS`` over the pairs that complete a match with one edge.

    The ``start`` and ``end`` roles apply to the vendor's own cell, and ``middle`` to other vendors' cells.

    Steps are ordered by time offset within their half, with the late half first on ties. A late end is then within
    an early start's window if and only if it sorts before it, and each half keeps its own order. One pass in each
    direction therefore covers all three cases for a match: all early, only its end late, or only its start early.
    """
    starts = _Choices("edges", "-second", "top").where("early AND edges > 0")
    middles = _Choices("other_edges", "0", "other_top").where("other_edges > 0")
    ends = _Choices("edges", "second", "top").where("edges > 0")
    early_ends = ends.where("early")
    late_ends = ends.where("NOT early")
    early_middles = middles.where("early")
    late_middles = middles.where("NOT early")
    running_agg = _Choices.named

    steps = steps.withColumn(
        "turn", expr(f"2 * pmod(second, {window_seconds}) + int(early)")
    )
    steps = _with_running_aggregates(
        steps,
        "ASC",
        starts_before=starts,
        late_middles=late_middles,
        ends_in_reach=late_ends,
    )
    steps = _with_running_aggregates(
        steps,
        "ASC",
        for_early_end=running_agg("starts_before").followed_by(early_middles),
        around_early_middle=starts.followed_by(running_agg("ends_in_reach")),
        both_late=running_agg("late_middles").followed_by(late_ends),
    )
    steps = _with_running_aggregates(
        steps,
        "DESC",
        ends_after=early_ends,
        early_middles=early_middles,
        starts_in_reach=starts,
    )
    steps = _with_running_aggregates(
        steps,
        "DESC",
        both_early=early_middles.followed_by(running_agg("ends_after")),
        for_late_end=starts.followed_by(running_agg("early_middles")),
        around_late_middle=running_agg("starts_in_reach").followed_by(late_ends),
    )

    start_pairs = _combine_candidates(
        running_agg("both_early"),
        running_agg("early_middles").followed_by(running_agg("ends_in_reach")),
        running_agg("both_late"),
    )
    late_end_pairs = _combine_candidates(
        running_agg("for_late_end"),
        running_agg("starts_in_reach").followed_by(running_agg("late_middles")),
    )
    end_pairs = _combine_candidates(
        running_agg("for_early_end").where("early"), late_end_pairs.where("NOT early")
    )
    early_middle_pairs = _combine_candidates(
        running_agg("starts_before").followed_by(running_agg("ends_after")),
        running_agg("around_early_middle"),
    )
    choices_by_role = {
        "start": start_pairs.where("early").followed_by(_Choices("1", "-second", "0")),
        "middle": _combine_candidates(
            early_middle_pairs.where("early"),
            running_agg("around_late_middle").where("NOT early"),
        ),
        "end": end_pairs.followed_by(_Choices("1", "second", "0")),
    }
    metric_exprs = (
        f"{sql} AS {role}_{metric}"
        for role, choices in choices_by_role.items()
        for metric, sql in zip(AGGREGATIONS, choices)
    )
    return steps.selectExpr(
        *VENDOR_KEY,
        "second",
        "last_second",
        "edges IS NOT NULL AS is_cell",
        *metric_exprs,
    )


class _Choices(NamedTuple):
    """SQL expressions for a set of edge combinations: count, minimum sum of signed times and maximum sum of totals."""

    partners: str
    duration: str
    amount: str

    @classmethod
    def named(cls, prefix: str) -> "_Choices":
        return cls(*(f"{prefix}_{metric}" for metric in AGGREGATIONS))

    def where(self, condition: str) -> "_Choices":
        return _Choices(*(f"if({condition}, {sql}, NULL)" for sql in self))

    def followed_by(self, other: "_Choices") -> "_Choices":
        return _Choices(
            *(
                f"({left}) {operator} ({right})"
                for left, operator, right in zip(self, "*++", other)
            )
        )


def _combine_candidates(*candidates: _Choices) -> _Choices:
    partners, durations, amounts = zip(*candidates)
    total = " + ".join(f"coalesce({sql}, 0)" for sql in partners)
    return _Choices(
        total, f"least({', '.join(durations)})", f"greatest({', '.join(amounts)})"
    )


def _with_running_aggregates(
    steps: DataFrame, direction: str, **candidates: _Choices
) -> DataFrame:
    """Add running aggregates of each candidate set over the segment's preceding steps, sorted in ``direction``."""
    window_sql = f"PARTITION BY {', '.join(SEGMENT_KEY)} ORDER BY turn {direction}"
    agg_exprs = (
        f"{agg_func}({sql}) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {prefix}_{metric}"
        for prefix, choices in candidates.items()
        for (metric, agg_func), sql in zip(AGGREGATIONS.items(), choices)
    )
    return steps.selectExpr("*", *agg_exprs)
