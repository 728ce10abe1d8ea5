"""Build a few links per posting that yield the same connected components as all circular payments.

A *cell* is the postings of one vendor in one second. A second is *foreign* to a vendor if another vendor has a cell
in it. A cell that starts any match also starts one through each other vendor's cell in its next foreign second, and
the same holds in reverse for a cell that ends one. If a start's farthest end lies beyond two foreign seconds, all
cells from the first of those to the last are connected. These two properties cover every match.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    expr,
    lag,
    last,
    struct,
    when,
)

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.ordering import apply_window_in_blocks
from tallytrace.distributed.scratch import materialize
from tallytrace.functions.aggregates import top_two_values
from tallytrace.operators.cycle_steps import VENDOR_KEY
from tallytrace.operators.cycles import vendor_cells

_SECOND_KEY = ("source_file", "second")


def cycle_links(
    postings: DataFrame, roles: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return document links as (``doc_id``, ``other``) pairs. ``roles`` is the ``cycle_roles`` of ``postings``."""
    window_seconds = limits.window_seconds
    cells = materialize(
        vendor_cells(postings).select(*VENDOR_KEY, "second", "least_doc")
    )
    active_seconds = materialize(_summarize_active_seconds(cells, window_seconds))
    endpoints = materialize(_endpoint_cells(cells, active_seconds, window_seconds))
    intra_cell_links = lookup_join(roles, cells, [*VENDOR_KEY, "second"]).select(
        "doc_id", col("least_doc").alias("other")
    )
    return intra_cell_links.union(
        _link_to_middles(endpoints, cells, active_seconds)
    ).union(_link_overlapping_spans(endpoints, cells, active_seconds, window_seconds))


def _summarize_active_seconds(cells: DataFrame, window_seconds: int) -> DataFrame:
    """Return each active second's top ``two`` cells by vendor id and its neighbours in each direction: the nearest
    second, its ``sole`` vendor if it has only one, and the nearest second ``beyond`` not exclusive to that vendor.
    """

    def with_neighbours(df: DataFrame, time_window: WindowSpec) -> DataFrame:
        for side, side_window in {
            "before": time_window,
            "after": time_window.orderBy(desc("second")),
        }.items():
            nearest_second = lag("second").over(side_window).alias("second")
            sole_vendor = lag("sole").over(side_window).alias("sole")
            df = df.withColumn(
                side, when(col("sole") == sole_vendor, None).otherwise(nearest_second)
            )
            fallback_second = last(side, ignorenulls=True).over(
                side_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            df = df.withColumn(
                side,
                struct(nearest_second, sole_vendor, fallback_second.alias("beyond")),
            )
        return df

    active_seconds = cells.groupBy(*_SECOND_KEY).agg(
        top_two_values(struct("vendor_id", "least_doc")).alias("two")
    )
    active_seconds = active_seconds.withColumn(
        "sole", expr("if(size(two) = 1, two[0].vendor_id, NULL)")
    )
    return apply_window_in_blocks(
        active_seconds,
        ["source_file"],
        "second",
        with_neighbours,
        before=window_seconds,
        after=window_seconds,
    )


def _endpoint_cells(
    cells: DataFrame, active_seconds: DataFrame, window_seconds: int
) -> DataFrame:
    """Return start cells with their ``first`` and ``last`` middle seconds, and end cells with their ``latest``."""

    def with_middle_seconds(df: DataFrame, time_window: WindowSpec) -> DataFrame:
        last_middle = F.max("before").over(time_window.rangeBetween(1, window_seconds))
        earliest_middle = F.min("after").over(
            time_window.rangeBetween(-window_seconds, -1)
        )
        is_start = last_middle > col("second")
        is_end = earliest_middle < col("second")
        middle_cols = {
            "first": when(is_start, col("after")),
            "last": last_middle,
            "latest": when(is_end, col("before")),
        }
        return df.withColumns(middle_cols)

    foreign_second_exprs = (
        f"if({side}.sole = vendor_id, {side}.beyond, {side}.second) AS {side}"
        for side in ("before", "after")
    )
    cells_with_neighbours = lookup_join(cells, active_seconds, _SECOND_KEY).selectExpr(
        *cells.columns, *foreign_second_exprs
    )
    candidates = apply_window_in_blocks(
        cells_with_neighbours,
        VENDOR_KEY,
        "second",
        with_middle_seconds,
        before=window_seconds,
        after=window_seconds,
    )
    return candidates.dropna("all", subset=["first", "latest"])


def _link_to_middles(
    endpoints: DataFrame, cells: DataFrame, active_seconds: DataFrame
) -> DataFrame:
    """Link start and end cells to the other vendors' cells in their nearest middle second.

    Each side is linked only to the other side's top two vendors by id, which is as connected as linking all pairs.
    """

    def link_to_other_vendors(df: DataFrame, top_vendors: DataFrame) -> DataFrame:
        pairs = lookup_join(df, top_vendors, _SECOND_KEY).withColumn(
            "other", explode("two")
        )
        return pairs.where("vendor_id != other.vendor_id").select(
            "least_doc", "other.least_doc"
        )

    endpoints_by_middle = endpoints.select(
        *VENDOR_KEY,
        "least_doc",
        explode(array_compact(array("first", "latest"))).alias("second"),
    )
    top_endpoints = (
        endpoints_by_middle.groupBy(*VENDOR_KEY, "second")
        .agg(F.min("least_doc").alias("least_doc"))
        .groupBy(*_SECOND_KEY)
        .agg(top_two_values(struct("vendor_id", "least_doc")).alias("two"))
    )
    return link_to_other_vendors(endpoints_by_middle, active_seconds).union(
        link_to_other_vendors(cells, top_endpoints)
    )


def _link_overlapping_spans(
    endpoints: DataFrame,
    cells: DataFrame,
    active_seconds: DataFrame,
    window_seconds: int,
) -> DataFrame:
    """Link each cell between a start's first and last middle to an anchor document where overlapping spans begin."""

    def with_anchor(df: DataFrame, time_window: WindowSpec) -> DataFrame:
        max_previous_end = F.max("last").over(
            time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        df = df.withColumn("tied", (max_previous_end >= col("second")).eqNullSafe(True))
        anchor = last(when(~col("tied"), col("two")[0]["least_doc"]), ignorenulls=True)
        return df.withColumn(
            "anchor", anchor.over(time_window.rowsBetween(Window.unboundedPreceding, 0))
        )

    spans = endpoints.where("first < last").groupBy(
        "source_file", col("first").alias("second")
    )
    timeline = active_seconds.select(*_SECOND_KEY, "two").join(
        spans.agg(F.max("last").alias("last")), list(_SECOND_KEY), "left"
    )
    covered_seconds = apply_window_in_blocks(
        timeline, ["source_file"], "second", with_anchor, before=window_seconds
    ).where("tied OR last > second")
    return lookup_join(
        cells, covered_seconds.select(*_SECOND_KEY, "anchor"), _SECOND_KEY
    ).select("least_doc", "anchor")
