"""Detect lapping: two documents for the same vendor, close in time, with nearly equal positive totals.

Each pair of a vendor's invoice or receipt edges counts as one match, so parallel edges multiply the count.
Matches grow quadratically for high-volume vendors, so they are enumerated only by functions that return them.
"""

from math import log

from pyspark.sql import Column, DataFrame, GroupedData, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    last,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.joins import (
    band_join,
    bundle_rows,
    lookup_join,
    repeat_rows,
    spread,
)
from tallytrace.distributed.ordering import apply_window_in_blocks, top_n_overall
from tallytrace.distributed.scratch import materialize
from tallytrace.functions.aggregates import count_sum
from tallytrace.functions.keys import block_start
from tallytrace.kernels.similar_amounts import RESULT_SCHEMA, count_matches

LAPPING_MEASURES = (
    "lapping_pair_count",
    "lapping_min_diff_ratio",
    "lapping_min_time_gap",
)

POSTINGS_PER_TASK = 200_000

_VENDOR_KEY = ("source_file", "vendor_id")


def lapping_matches(postings: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Return one row per matching document pair and vendor.

    ``n_matches`` counts the edge pairs, and ``second`` is the timestamp of ``doc2``. Candidates are joined on
    time first, then pruned by each bundle's amount range, and only then exploded into document pairs.
    """
    cell_key = [*_VENDOR_KEY, "second"]
    bundles = bundle_rows(
        _filter_eligible(postings),
        cell_key,
        ["total_amount", "doc_id", "lapping_edges"],
    ).withColumns(
        {
            "least": array_min("members.total_amount"),
            "most": array_max("members.total_amount"),
        }
    )
    earlier_bundles = bundles.toDF(
        *_VENDOR_KEY, "start", "first_members", "first_least", "first_most"
    )
    timestamps = bundles.select(*cell_key).distinct()
    may_match = _is_below_ratio_limit(
        "least", "first_most", limits
    ) & _is_below_ratio_limit("first_least", "most", limits)
    return (
        band_join(
            earlier_bundles,
            timestamps,
            _VENDOR_KEY,
            "start",
            "second",
            limits.window_seconds,
        )
        .where(col("second") > col("start"))
        .transform(lookup_join, bundles, cell_key)
        .where(may_match)
        .transform(spread)
        .withColumn("earlier", explode("first_members"))
        .withColumn("later", explode("members"))
        .transform(_filter_similar_amounts, limits)
    )


def lapping_pairs(postings: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Return one row per matching edge pair."""
    edges = repeat_rows(_filter_eligible(postings), "lapping_edges").withColumn(
        "lapping_edges", lit(1)
    )
    return lapping_matches(edges, limits).drop("n_matches", "second")


def closest_pairs(
    postings: DataFrame, limit: int = 500, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the ``limit`` matches with the smallest time gap across runs, breaking ties by document and vendor IDs.

    The earlier document of each result must rank in the top ``limit`` by minimum time gap, so
    only the matches of those documents are enumerated.
    """
    top_documents = (
        lapping_roles(postings, limits)
        .where(col("role") == "first")
        .groupBy("doc_id")
        .agg(F.min("min_gap").alias("min_gap"))
        .orderBy("min_gap", "doc_id")
        .limit(limit)
    )
    eligible = _filter_eligible(postings)
    posting_struct = struct("total_amount", "doc_id", "lapping_edges")
    block = block_start(col("second"), limits.window_seconds)
    candidate_block = explode(array(block, block + limits.window_seconds))
    earlier_df = eligible.join(broadcast(top_documents), "doc_id", "left_semi").select(
        *_VENDOR_KEY,
        candidate_block.alias("block"),
        col("second").alias("start"),
        posting_struct.alias("earlier"),
    )
    later_df = eligible.select(
        *_VENDOR_KEY, block.alias("block"), "second", posting_struct.alias("later")
    )
    pairs = (
        lookup_join(later_df, earlier_df, [*_VENDOR_KEY, "block"])
        .where((col("second") - col("start")).between(1, limits.window_seconds))
        .transform(_filter_similar_amounts, limits)
        .withColumn(
            "n_matches", explode(sequence(lit(1), least("n_matches", lit(limit))))
        )
        .drop("n_matches", "second")
    )
    return top_n_overall(pairs, ["time_gap", "doc1", "doc2", "vendor"], limit)


def closest_partners(
    postings: DataFrame, documents: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return each matched document's nearest match in time as ``partners``. Expects a small ``documents`` input."""
    window_seconds = limits.window_seconds
    posting_struct = struct("total_amount", "doc_id", "lapping_edges")
    eligible = _filter_eligible(postings)
    gap = F.abs("time_gap")
    probes = eligible.join(documents, "doc_id", "left_semi").select(
        *_VENDOR_KEY,
        col("second").alias("start"),
        (col("second") - window_seconds).alias("since"),
        posting_struct.alias("earlier"),
    )
    candidates = eligible.select(*_VENDOR_KEY, "second", posting_struct.alias("later"))
    return (
        band_join(
            probes, candidates, _VENDOR_KEY, "since", "second", 2 * window_seconds
        )
        .transform(_filter_similar_amounts, limits)
        .where(gap > 0)
        .groupBy(col("doc1").alias("doc_id"))
        .agg(array(min_by("doc2", struct(gap, "doc2"))).alias("partners"))
    )


def lapping_roles(postings: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Aggregate matches by document, vendor and role in the pair (``first`` or ``second``).

    Returns ``n_matches``, ``min_ratio`` and ``min_gap`` per role. Each vendor's timeline is partitioned into
    tiles, each grouped with the candidates within its time window. Skewed tiles are salted into a grid of
    probe shards by candidate shards, so each task gets a small multiple of ``POSTINGS_PER_TASK`` rows.
    """
    window_seconds = limits.window_seconds
    tile_width = 4 * window_seconds
    timestamp = col("second")
    tile_key = [*_VENDOR_KEY, "tile"]
    eligible = _filter_eligible(postings)
    probes = eligible.withColumn("tile", block_start(timestamp, tile_width))
    overlapping_tiles = sequence(
        block_start(timestamp - window_seconds, tile_width),
        block_start(timestamp + window_seconds, tile_width),
        lit(tile_width),
    )
    candidates = eligible.withColumn("tile", explode(overlapping_tiles))
    n_postings = eligible.count()
    n_tasks = max(
        postings.sparkSession.sparkContext.defaultParallelism,
        n_postings // POSTINGS_PER_TASK + 1,
    )
    n_shards = lit(1)
    if n_postings > POSTINGS_PER_TASK:
        required_shards = ceil(count("*") / POSTINGS_PER_TASK).alias("shards")
        skewed_tiles = materialize(
            candidates.groupBy(*tile_key).agg(required_shards).where("shards > 1")
        )
        probes, candidates = (
            lookup_join(df, skewed_tiles, tile_key, "left")
            for df in (probes, candidates)
        )
        n_shards = coalesce("shards", n_shards)
        n_tasks += skewed_tiles.agg(count_sum(n_shards * n_shards)).first()[0]

    def group_by_task(
        df: DataFrame, salt_axis: str, replica_axis: str, *columns: Column | str
    ) -> GroupedData:
        shard_key = to_json(struct(*tile_key, "grid_row", "grid_column")).alias("lane")
        offset = (timestamp - col("tile") + window_seconds).alias("offset")
        # The two sides of a cogroup must not share a column reference, or Spark prunes it from one side.
        weight = col("lapping_edges").alias("weight")
        return (
            df.withColumn(salt_axis, pmod(F.hash("doc_id"), n_shards))
            .withColumn(replica_axis, explode(sequence(lit(0), n_shards - 1)))
            .select(shard_key, offset, weight, *columns)
            .withColumn("task", pmod(xxhash64("lane"), lit(n_tasks)))
            .groupBy("task")
        )

    # b matches a if and only if lower * lower * a < lower * upper * b < upper * upper * a.
    lower, upper = _ratio_factors(limits)
    amount = col("total_amount")
    low_key, key, high_key = (
        (amount * factor).cast("decimal(38,2)").alias(name)
        for name, factor in {
            "low_key": lower * lower,
            "key": lower * upper,
            "high_key": upper * upper,
        }.items()
    )
    cents = _to_cents(amount).alias("cents")
    return (
        group_by_task(
            probes,
            "grid_row",
            "grid_column",
            cents,
            key,
            low_key,
            high_key,
            *_VENDOR_KEY,
            "doc_id",
        )
        .cogroup(group_by_task(candidates, "grid_column", "grid_row", cents, key))
        .applyInArrow(
            lambda left, right: count_matches(left, right, window_seconds),
            RESULT_SCHEMA,
        )
    )


def lapping_links(
    postings: DataFrame, roles: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Build a sparse edge list (``doc_id``, ``other``) with the same connected components as all lapping pairs.

    ``roles`` is the ``lapping_roles`` output for ``postings``. Totals are bucketed into bands such that totals in the
    same band always match and totals three bands apart never do. In each time direction, a posting links to the
    nearest posting in its own band and to the closest total within the window in each neighbouring band, provided
    the totals match. This yields at most ten links per posting.
    """
    window_seconds, (lower, upper) = limits.window_seconds, _ratio_factors(limits)
    frames = [(-window_seconds, -1), (1, window_seconds)]
    cell_key = [*_VENDOR_KEY, "band", "second"]
    amount_band = floor(F.log("total_amount") / (0.75 * log(upper / lower)))
    band_offset = col("shift")
    probes = (
        _filter_eligible(postings)
        .join(roles, ["doc_id", "vendor_id"], "left_semi")
        .withColumn("shift", explode(sequence(lit(-2), lit(2))))
        .withColumn("band", amount_band + band_offset)
    )

    def add_candidates(cells: DataFrame, window_spec: WindowSpec) -> DataFrame:
        min_posting, max_posting, (preceding, following) = (
            col("least"),
            col("most"),
            (window_spec.rangeBetween(*frame) for frame in frames),
        )
        candidate_cols = {
            "greatest_totals": array(
                F.max(max_posting).over(preceding), F.max(max_posting).over(following)
            ),
            "nearest": array(
                last(min_posting, True).over(preceding),
                first(min_posting, True).over(following),
            ),
            "least_totals": array(
                F.min(min_posting).over(preceding), F.min(min_posting).over(following)
            ),
        }
        return cells.withColumns(candidate_cols)

    posting_struct = when(band_offset == 0, struct("total_amount", "doc_id"))
    cells = probes.groupBy(*cell_key).agg(
        F.min(posting_struct).alias("least"), F.max(posting_struct).alias("most")
    )
    cells = materialize(
        apply_window_in_blocks(
            cells,
            cell_key[:-1],
            "second",
            add_candidates,
            before=window_seconds,
            after=window_seconds,
        )
    )
    cross_band_candidates = when(band_offset < 0, col("greatest_totals")).when(
        band_offset > 0, col("least_totals")
    )
    amount_col = "total_amount"
    candidate_amount_col = "offer.total_amount"
    return (
        lookup_join(probes, cells, cell_key)
        .withColumn("offer", explode(cross_band_candidates.otherwise(col("nearest"))))
        .where(
            _is_below_ratio_limit(amount_col, candidate_amount_col, limits)
            & _is_below_ratio_limit(candidate_amount_col, amount_col, limits)
        )
        .select("doc_id", col("offer.doc_id").alias("other"))
    )


def roles_from_pairs(pairs: DataFrame) -> DataFrame:
    """Convert enumerated matches, such as a shortlist, to the ``lapping_roles`` format."""
    return pairs.select(
        explode(array("doc1", "doc2")).alias("doc_id"),
        lit(1).alias("n_matches"),
        col("amount_diff_ratio").alias("min_ratio"),
        col("time_gap").alias("min_gap"),
    )


def lapping_measures(roles: DataFrame) -> DataFrame:
    """Compute ``LAPPING_MEASURES`` for each document with at least one match."""
    return roles.groupBy("doc_id").agg(
        F.sum("n_matches").alias("lapping_pair_count"),
        F.min("min_ratio").alias("lapping_min_diff_ratio"),
        F.min("min_gap").alias("lapping_min_time_gap"),
    )


def lapping_score(max_pair_count: Column, limits: Thresholds = DEFAULTS) -> Column:
    """Score from 0 to 1 by pair count (scaled by ``max_pair_count``), amount similarity and time proximity."""
    frequency = least(
        col("lapping_pair_count") / greatest(max_pair_count, lit(1)), lit(1.0)
    )
    similarity = 1 - col("lapping_min_diff_ratio")
    return (
        frequency
        * similarity
        * (1 - col("lapping_min_time_gap") / limits.window_seconds)
    )


def lapping_features(roles: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Compute ``lapping_measures`` and add the ``lapping_score`` column."""
    measures = materialize(lapping_measures(roles))
    max_pair_count = measures.agg(F.max("lapping_pair_count")).scalar()
    return measures.withColumn("lapping_score", lapping_score(max_pair_count, limits))


def _filter_eligible(postings: DataFrame) -> DataFrame:
    is_eligible = (
        (col("lapping_edges") > 0)
        & (col("total_amount") > 0)
        & col("second").isNotNull()
    )
    return postings.where(is_eligible).select(
        *_VENDOR_KEY, "second", "doc_id", "total_amount", "lapping_edges"
    )


def _ratio_factors(limits: Thresholds) -> tuple[int, int]:
    """Return integers (lower, upper) such that a and b match iff lower * a < upper * b and lower * b < upper * a."""
    ratio = limits.lapping_ratio
    return (
        2 * ratio.denominator - ratio.numerator,
        2 * ratio.denominator + ratio.numerator,
    )


def _is_below_ratio_limit(amount: str, other_amount: str, limits: Thresholds) -> Column:
    lower, upper = _ratio_factors(limits)
    return col(amount) * lower < col(other_amount) * upper


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("double")


def _filter_similar_amounts(candidates: DataFrame, limits: Thresholds) -> DataFrame:
    """Return a match for each ``earlier``/``later`` posting pair whose totals are within the ratio threshold."""
    earlier_cents = _to_cents(col("earlier.total_amount"))
    later_cents = _to_cents(col("later.total_amount"))
    return candidates.select(
        "source_file",
        col("earlier.doc_id").alias("doc1"),
        col("later.doc_id").alias("doc2"),
        col("vendor_id").alias("vendor"),
        col("earlier.total_amount").alias("amount1"),
        col("later.total_amount").alias("amount2"),
        (
            F.abs(earlier_cents - later_cents) / ((earlier_cents + later_cents) / 2)
        ).alias("amount_diff_ratio"),
        (col("second") - col("start")).alias("time_gap"),
        (col("earlier.lapping_edges") * col("later.lapping_edges")).alias("n_matches"),
        "second",
    ).where(
        _is_below_ratio_limit("amount1", "amount2", limits)
        & _is_below_ratio_limit("amount2", "amount1", limits)
    )
