"""Circular payments: three documents of one run that go to vendors A, B and A within a time window.

Times must strictly increase, other documents may lie between the three, and parallel typed edges multiply
the match count. The number of matches is cubic in the documents per window, so the pattern is matched on
*cells* (the postings of one vendor in one second), and counts, minima and maxima come from running
aggregates; see ``cycle_steps``. Only the functions that return matches enumerate document combinations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.joins import (
    band_join,
    bundle_rows,
    lookup_join,
    repeat_rows,
    spread,
)
from tallytrace.distributed.ordering import top_n_per_group
from tallytrace.distributed.scratch import materialize
from tallytrace.functions.aggregates import top_two_values
from tallytrace.functions.keys import block_start
from tallytrace.operators.cycle_steps import (
    AGGREGATIONS,
    SEGMENT_KEY,
    VENDOR_KEY,
    aggregate_step_partners,
    vendor_steps,
)
from tallytrace.schema import TOTAL_AMOUNT

CYCLE_FEATURES = ("cycle_count", "min_cycle_duration", "max_cycle_amount")

_MIDDLE_BLOCK_SECONDS = 32

_CELL_KEY = (*VENDOR_KEY, "second")
_VENDOR_COLUMN_BY_ROLE = {
    "start": "cycle_vendor",
    "middle": "middle_vendor",
    "end": "cycle_vendor",
}
_REVIEW_ORDER = (
    "cycle_duration_seconds",
    "start_doc",
    "middle_doc",
    "end_doc",
    "cycle_vendor",
    "middle_vendor",
)


def circular_payments(postings: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Return one row per circular payment match."""
    cells = vendor_cells(postings)
    bundles = bundle_rows(
        repeat_rows(_filter_eligible(postings), "typed_edges"),
        _CELL_KEY,
        ["doc_id", "total_amount"],
    )
    matches = _join_middle_cells(
        _find_spans(_find_start_cells(cells, limits), cells, limits), cells
    )
    # Each join can fan out the rows of a large cell, so repartition before the next to limit skew.
    for role in _VENDOR_COLUMN_BY_ROLE:
        matches = spread(
            lookup_join(
                matches,
                bundles.toDF(*_cell_key_for_role(role), f"{role}_members"),
                _cell_key_for_role(role),
            )
        )
    for role in _VENDOR_COLUMN_BY_ROLE:
        member = inline(f"{role}_members").alias(f"{role}_doc", f"{role}_amount")
        matches = matches.drop(f"{role}_doc").select("*", member)
    return matches.select("source_file", *_match_columns())


def shortest_cycles(
    postings: DataFrame, per_run: int = 100, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the ``per_run`` shortest matches of each run by duration, breaking ties by document and vendor ids.

    Until a cell is expanded, its minimum document id represents it, so every row sorts like its top-ranked
    match. Pruning to ``per_run`` rows after each step therefore never drops a top match.
    """

    def keep_top_matches(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, ["source_file"], _REVIEW_ORDER, per_run)

    def keep_shortest(df: DataFrame) -> DataFrame:
        rank = F.rank().over(
            Window.partitionBy("source_file").orderBy(
                "cycle_duration_seconds", "start_doc"
            )
        )
        return df.withColumn("rank", rank).where(col("rank") <= per_run)

    cells = vendor_cells(postings)
    matches = keep_top_matches(
        _join_middle_cells(
            keep_shortest(
                _find_spans(
                    keep_shortest(_find_start_cells(cells, limits)), cells, limits
                )
            ),
            cells,
        )
    )

    copy_index = explode(sequence(lit(1), least("typed_edges", lit(per_run))))
    edges = top_n_per_group(
        _filter_eligible(postings).withColumn("copy", copy_index),
        _CELL_KEY,
        ["doc_id"],
        per_run,
    )
    for role in _VENDOR_COLUMN_BY_ROLE:
        role_cols = (*_cell_key_for_role(role), f"{role}_doc", f"{role}_amount")
        documents = edges.select(*_CELL_KEY, "doc_id", "total_amount").toDF(*role_cols)
        matches = keep_top_matches(
            matches.drop(f"{role}_doc").join(documents, _cell_key_for_role(role))
        )
    return matches.select("source_file", "rank", *_match_columns())


def cycle_roles(postings: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Aggregate matches by document, vendor and role (``start``, ``middle`` or ``end``).

    Returns ``n_matches``, ``min_duration`` and ``max_amount`` per role, with the posting's ``second``.
    """
    window_seconds = limits.window_seconds
    steps = aggregate_step_partners(
        vendor_steps(vendor_cells(postings), window_seconds), window_seconds
    )
    steps = materialize(
        steps.where("greatest(start_partners, middle_partners, end_partners) > 0")
    )
    cell_metrics = (
        steps.where("is_cell")
        .groupBy(*_CELL_KEY)
        .agg(
            *_role_aggregates("start"),
            *_role_aggregates("middle"),
            *_role_aggregates("end"),
        )
    )

    def best_other_vendor_sql(top_two_col: str) -> str:
        return f"get({top_two_col}, int(get({top_two_col}, 0).vendor_id <=> vendor_id)).value"

    # A cell is the middle of every start/end pair that encloses its second, except its own vendor's pairs.
    roles_sql = f"""stack(3,
        'start', start_partners, start_duration, start_amount,
        'end', end_partners, end_duration, end_amount,
        'middle', offered - coalesce(middle_partners, 0), -{best_other_vendor_sql("quickest")}, {best_other_vendor_sql("largest")}
    ) AS (role, partners, min_duration, amount)"""
    return (
        _filter_eligible(postings)
        .join(cell_metrics, list(_CELL_KEY), "left")
        .join(
            _enclosing_pairs_by_second(steps, postings, window_seconds),
            ["source_file", "second"],
            "left",
        )
        .selectExpr(*_CELL_KEY, "doc_id", "typed_edges", "total_amount", roles_sql)
        .where(col("partners") > 0)
        .selectExpr(
            *_CELL_KEY,
            "doc_id",
            "role",
            "typed_edges * partners AS n_matches",
            "min_duration",
            f"cast(total_amount + amount AS {TOTAL_AMOUNT}) AS max_amount",
        )
    )


def example_partners(
    postings: DataFrame, documents: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the two ``partners`` of one match, in time order, for each matched document in a small ``documents`` set."""
    window_seconds = limits.window_seconds
    cells = vendor_cells(postings)
    selected_postings = (
        _filter_eligible(postings)
        .join(documents, "doc_id", "left_semi")
        .withColumn("since", col("second") - window_seconds)
    )
    candidate_cells = cells.selectExpr(
        "source_file",
        "vendor_id AS other",
        "second AS at",
        "struct(second, least_doc) AS cell",
    )
    nearby_cells = band_join(
        selected_postings,
        candidate_cells,
        ["source_file"],
        "since",
        "at",
        2 * window_seconds,
    )
    cell_before = "if(at < second, cell, NULL)"
    cell_after = "if(at > second, cell, NULL)"
    agg_exprs = (
        f"min({cell_before}) first",
        f"max({cell_before}) previous",
        f"min({cell_after}) next",
        f"max({cell_after}) last",
    )
    by_vendor = nearby_cells.groupBy("doc_id", "vendor_id", "other").agg(
        *map(expr, agg_exprs)
    )

    same_vendor_filter = "FILTER (WHERE other = vendor_id)"
    other_vendor_filter = "FILTER (WHERE other != vendor_id)"
    pairs_sql = f"""array(
        array(min(next) {other_vendor_filter}, max(last) {same_vendor_filter}),
        min(if(next.second - previous.second <= {window_seconds}, array(previous, next), NULL)) {other_vendor_filter},
        array(min(first) {same_vendor_filter}, max(previous) {other_vendor_filter})
    ) AS pairs"""
    return (
        by_vendor.groupBy("doc_id", "vendor_id")
        .agg(expr(pairs_sql))
        .selectExpr("doc_id", "explode(pairs) AS pair")
        .where("pair[0].second < pair[1].second")
        .groupBy("doc_id")
        .agg(F.min("pair")["least_doc"].alias("partners"))
    )


def roles_from_matches(matches: DataFrame) -> DataFrame:
    """Convert enumerated matches, such as a shortlist, to the ``cycle_roles`` format."""
    return matches.select(
        explode(array("start_doc", "middle_doc", "end_doc")).alias("doc_id"),
        lit(1).alias("n_matches"),
        col("cycle_duration_seconds").alias("min_duration"),
        col("cycle_total_amount").alias("max_amount"),
    )


def cycle_features(roles: DataFrame) -> DataFrame:
    """Compute ``CYCLE_FEATURES`` for each document with any role. The amount is floored at 0."""
    return roles.groupBy("doc_id").agg(
        F.sum("n_matches").alias("cycle_count"),
        F.min("min_duration").alias("min_cycle_duration"),
        greatest(F.max("max_amount").cast("double"), lit(0.0)).alias(
            "max_cycle_amount"
        ),
    )


def vendor_cells(postings: DataFrame) -> DataFrame:
    """Aggregate postings into cells with their number of ``edges``, maximum total (``top``) and minimum document id."""
    metrics = {
        "edges": F.sum("typed_edges"),
        "top": F.max("total_amount"),
        "least_doc": F.min("doc_id"),
    }
    return (
        _filter_eligible(postings)
        .groupBy(*_CELL_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def _filter_eligible(postings: DataFrame) -> DataFrame:
    is_eligible = (col("typed_edges") > 0) & col("second").isNotNull()
    return postings.where(is_eligible).select(
        *_CELL_KEY, "doc_id", "total_amount", "typed_edges"
    )


def _role_aggregates(role: str) -> list[Column]:
    data_types = {"partners": "bigint", "duration": "bigint", "amount": "decimal(30,2)"}
    return [
        expr(
            f"cast({agg_func}({role}_{metric}) AS {data_types[metric]}) AS {role}_{metric}"
        )
        for metric, agg_func in AGGREGATIONS.items()
    ]


def _enclosing_pairs_by_second(
    steps: DataFrame, postings: DataFrame, window_seconds: int
) -> DataFrame:
    """Count the start/end pairs enclosing each second, and find the two shortest durations and largest amounts.

    Each duration and amount is tagged with its vendor if that vendor has a cell in that second. A vendor has no cell
    in its gaps, so gaps are merged across vendors first. Each step lies within one time block, and is then exploded
    to only the seconds of that block that have postings.
    """
    block = block_start(col("second"), window_seconds).alias("block")
    active_seconds = (
        _filter_eligible(postings)
        .groupBy("source_file", block)
        .agg(sort_array(collect_set("second")).alias("busy"))
    )
    first_pos, last_pos = (
        array_position("busy", col(name)).cast("int")
        for name in ("second", "last_second")
    )
    middle_steps = steps.where(col("middle_partners") > 0).withColumn(
        "vendor_id", expr("if(is_cell, vendor_id, NULL)")
    )
    return (
        middle_steps.groupBy(*_CELL_KEY, "last_second")
        .agg(*_role_aggregates("middle"))
        .withColumn("block", block)
        .transform(lookup_join, active_seconds, ["source_file", "block"])
        .withColumn(
            "second", explode(F.slice("busy", first_pos, last_pos - first_pos + 1))
        )
        .groupBy(*_CELL_KEY)
        .agg(*_role_aggregates("middle"))
        .groupBy("source_file", "second")
        .agg(
            F.sum("middle_partners").alias("offered"),
            top_two_values(expr("struct(-middle_duration AS value, vendor_id)")).alias(
                "quickest"
            ),
            top_two_values(expr("struct(middle_amount AS value, vendor_id)")).alias(
                "largest"
            ),
        )
    )


def _find_start_cells(cells: DataFrame, limits: Thresholds) -> DataFrame:
    """Return the cells that start a match, each with its minimum match duration."""
    later_steps = (
        Window.partitionBy(*SEGMENT_KEY)
        .orderBy(desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        vendor_steps(cells, limits.window_seconds)
        .withColumn(
            "next_cell", F.min(when(col("edges") > 0, col("second"))).over(later_steps)
        )
        .withColumn(
            "first_end",
            F.min(when(col("other_edges") > 0, col("next_cell"))).over(later_steps),
        )
        .where(f"early AND edges > 0 AND first_end <= second + {limits.window_seconds}")
        .selectExpr(
            "source_file",
            "vendor_id AS cycle_vendor",
            "second AS start_second",
            "least_doc AS start_doc",
            "first_end - second AS cycle_duration_seconds",
        )
    )


def _find_spans(starts: DataFrame, cells: DataFrame, limits: Thresholds) -> DataFrame:
    """Return the start/end cell pairs that have another vendor's edge between them."""
    ends = cells.select(*_CELL_KEY, "least_doc").toDF(
        *_cell_key_for_role("end"), "end_doc"
    )
    duration = col("end_second") - col("start_second")
    return (
        band_join(
            starts,
            ends,
            ["source_file", "cycle_vendor"],
            "start_second",
            "end_second",
            limits.window_seconds,
        )
        .where(duration >= col("cycle_duration_seconds"))
        .withColumn("cycle_duration_seconds", duration)
    )


def _join_middle_cells(spans: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each span to every other vendor's cell within it, using short time blocks as the join key."""
    start_block, middle_block, end_block = (
        block_start(col(f"{role}_second"), _MIDDLE_BLOCK_SECONDS)
        for role in _VENDOR_COLUMN_BY_ROLE
    )
    middles = (
        cells.select(*_CELL_KEY, "least_doc")
        .toDF(*_cell_key_for_role("middle"), "middle_doc")
        .withColumn("block", middle_block)
    )
    span_blocks = spans.withColumn(
        "block", explode(sequence(start_block, end_block, lit(_MIDDLE_BLOCK_SECONDS)))
    )
    return (
        lookup_join(span_blocks, middles, ["source_file", "block"])
        .where(
            "middle_vendor != cycle_vendor AND start_second < middle_second AND middle_second < end_second"
        )
        .drop("block")
    )


def _cell_key_for_role(role: str) -> list[str]:
    return ["source_file", _VENDOR_COLUMN_BY_ROLE[role], f"{role}_second"]


def _match_columns() -> list[Column | str]:
    total = (
        expr("start_amount + middle_amount + end_amount")
        .cast(TOTAL_AMOUNT)
        .alias("cycle_total_amount")
    )
    return [
        "start_doc",
        "middle_doc",
        "end_doc",
        "cycle_vendor",
        "middle_vendor",
        "cycle_duration_seconds",
        total,
    ]
