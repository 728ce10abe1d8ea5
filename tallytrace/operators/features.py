"""Build the feature table, with one row of detector features per document."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.distributed.joins import fits_broadcast
from tallytrace.distributed.scratch import materialize
from tallytrace.operators import amounts, chains, cycles, density, lapping
from tallytrace.operators.graph import DEGREE_COLUMNS, DocumentGraph, vendor_postings
from tallytrace.operators.timeline import apply_run_window, build_timeline, with_gaps
from tallytrace.schema import DOCUMENT_COLUMNS

STRUCTURAL_FEATURES = (
    *DEGREE_COLUMNS,
    "total_degree",
    "time_from_prev",
    "time_to_next",
)
ZSCORE_FEATURES = ("amount_global_zscore", "amount_vendor_zscore", "vendor_doc_count")
GRAPH_FEATURES = (
    *STRUCTURAL_FEATURES,
    *cycles.CYCLE_FEATURES,
    "in_cycle",
    *lapping.LAPPING_MEASURES,
    "lapping_score",
    *density.HORIZONS,
    "density_score",
    *chains.CHAIN_FEATURES,
    *ZSCORE_FEATURES,
    "amount_anomaly_score",
)
BASE_FEATURES = ("total_amount", "line_count")
MODEL_FEATURES = (*BASE_FEATURES, *GRAPH_FEATURES)

# Measures that are scaled by their ledger-wide maximum when computing scores.
MAX_SCALED_MEASURES = ("lapping_pair_count", *density.HORIZONS)


@dataclass(frozen=True)
class ShortlistSizes:
    """Maximum number of matches each pattern detector shortlists for review."""

    cycles_per_run: int = 100
    lapping_pairs: int = 500
    chains_per_run: int = 100


def compute_document_measures(
    graph: DocumentGraph,
    limits: Thresholds = DEFAULTS,
    baselines: amounts.Baselines | None = None,
) -> DataFrame:
    """Run all detectors, counting every match, and materialize the measures for each document.

    Gaps, densities and chains are computed in one pass over the timeline, and the vendor detectors share
    one postings table. Totals remain exact decimals; ``feature_table`` adds the scores. If the graph
    contains partial runs, pass ``baselines`` computed from the complete runs.

    The document measures are written once: concurrently with the vendor detectors if the postings are small
    enough for a broadcast join on every read, and otherwise after joining the vendor measures.
    """
    passthrough_cols = [
        name
        for name in graph.documents.columns
        if name not in ("doc_id", "source_file")
    ]
    timeline = build_timeline(graph.documents, keep=passthrough_cols)
    postings = vendor_postings(DocumentGraph(timeline, graph.vendor_links))
    run_stats, vendor_stats = baselines or amounts.Baselines.of(timeline, postings)
    can_broadcast = fits_broadcast(postings)

    def add_window_features(df: DataFrame, run: WindowSpec) -> DataFrame:
        return density.with_densities(
            chains.with_chains(_with_structural_features(df, run), run, limits),
            run,
            limits,
        )

    def compute_cycle_measures() -> DataFrame:
        return materialize(cycles.cycle_features(cycles.cycle_roles(postings, limits)))

    def compute_lapping_and_zscores() -> DataFrame:
        lapping_df = lapping.lapping_measures(lapping.lapping_roles(postings, limits))
        return materialize(
            amounts.vendor_zscores(timeline, vendor_stats).join(
                lapping_df, "doc_id", "full"
            )
        )

    def compute_time_measures() -> DataFrame:
        overlap = limits.max_chain_length
        scored_df = amounts.with_run_zscore(timeline, materialize(run_stats))
        windowed_df = apply_run_window(
            scored_df,
            add_window_features,
            before=overlap,
            after=max(overlap, limits.density_lookahead),
        )
        return (
            materialize(_select_measures(windowed_df)) if can_broadcast else windowed_df
        )

    *vendor_dfs, measures_df = run_concurrently(
        timeline.sparkSession,
        [compute_cycle_measures, compute_lapping_and_zscores, compute_time_measures],
    )
    for vendor_df in vendor_dfs:
        measures_df = measures_df.join(vendor_df, "doc_id", "left")
    measures_df = _with_defaults(_select_measures(measures_df))
    return measures_df if can_broadcast else materialize(measures_df)


def pattern_counts(graph: DocumentGraph, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Run only the three pattern detectors and materialize one row per matched document and detector."""
    timeline = build_timeline(
        graph.documents, keep=["timestamp", "total_amount", "is_fraud"]
    )
    postings = vendor_postings(DocumentGraph(timeline, graph.vendor_links))
    overlap = limits.max_chain_length
    chains_df = apply_run_window(
        timeline,
        partial(chains.with_chains, limits=limits),
        before=overlap,
        after=overlap,
    )
    counts = chains_df.where(col("chain_count") > 0).select(
        "doc_id", "source_file", "chain_count", "chains_started"
    )
    for name, roles_fn in {
        "cycle_count": cycles.cycle_roles,
        "lapping_pair_count": lapping.lapping_roles,
    }.items():
        matches = (
            roles_fn(postings, limits)
            .groupBy("doc_id", "source_file")
            .agg(F.sum("n_matches").alias(name))
        )
        counts = counts.unionByName(matches, allowMissingColumns=True)
    return materialize(counts)


def compute_maxima(measures_df: DataFrame) -> dict[str, int]:
    """Return the maximum of each column in ``MAX_SCALED_MEASURES``."""
    return (
        measures_df.agg(
            *(coalesce(F.max(name), lit(0)).alias(name) for name in MAX_SCALED_MEASURES)
        )
        .first()
        .asDict()
    )


def feature_table(
    measures_df: DataFrame,
    limits: Thresholds = DEFAULTS,
    peaks: dict[str, int] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build non-null ``MODEL_FEATURES`` from ``compute_document_measures`` output, retaining the ``keep`` columns.

    Pass the ledger-wide maxima as ``peaks`` to score a subset on the same scale as the full ledger.
    """
    peaks = peaks or compute_maxima(measures_df)
    derived_cols = {
        "total_amount": col("total_amount").cast("double"),
        "in_cycle": (col("cycle_count") > 0).cast("int"),
        "lapping_score": lapping.lapping_score(
            lit(peaks["lapping_pair_count"]), limits
        ),
        "density_score": density.density_score(peaks),
        "amount_anomaly_score": F.abs("amount_global_zscore"),
    }
    return measures_df.withColumns(derived_cols).select(
        *DOCUMENT_COLUMNS, *GRAPH_FEATURES, *keep
    )


def compute_ledger_features(
    graph: DocumentGraph, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute the ``feature_table`` for an entire ledger."""
    return feature_table(compute_document_measures(graph, limits), limits)


def structural_features(documents: DataFrame) -> DataFrame:
    """Return each document's edge counts by type and time gaps to the previous and next documents."""
    timeline = build_timeline(documents, keep=DEGREE_COLUMNS)
    return apply_run_window(
        timeline, _with_structural_features, before=1, after=1
    ).select("doc_id", *STRUCTURAL_FEATURES)


def zscore_features(graph: DocumentGraph) -> DataFrame:
    """Compute z-scores of each document's total against its run and vendor baselines."""
    documents = materialize(
        graph.documents.select("doc_id", "source_file", "total_amount", "last_vendor")
    )
    run_stats, vendor_stats = amounts.Baselines.of(
        documents, graph.vendor_links.join(documents, "doc_id")
    )
    scored_df = amounts.with_run_zscore(documents, run_stats).join(
        amounts.vendor_zscores(documents, vendor_stats), "doc_id", "left"
    )
    return _with_defaults(scored_df.select("doc_id", *ZSCORE_FEATURES))


def vendor_pattern_features(
    postings: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute cycle and lapping features for documents with at least one cycle or lapping match."""
    return _run_detectors(
        postings.sparkSession,
        lambda: cycles.cycle_features(cycles.cycle_roles(postings, limits)),
        lambda: lapping.lapping_features(
            lapping.lapping_roles(postings, limits), limits
        ),
    )


def shortlist_features(
    graph: DocumentGraph,
    sizes: ShortlistSizes = ShortlistSizes(),
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Compute cycle, lapping and chain features for shortlisted documents, using only shortlisted matches."""
    documents = materialize(
        graph.documents.select(
            "doc_id", "source_file", "timestamp", "total_amount", "is_fraud"
        )
    )
    postings = vendor_postings(DocumentGraph(documents, graph.vendor_links))

    def compute_cycle_features() -> DataFrame:
        matches = cycles.shortest_cycles(postings, sizes.cycles_per_run, limits)
        return cycles.cycle_features(cycles.roles_from_matches(matches))

    def compute_lapping_features() -> DataFrame:
        pairs = lapping.closest_pairs(postings, sizes.lapping_pairs, limits)
        return lapping.lapping_features(lapping.roles_from_pairs(pairs), limits)

    def compute_chain_features() -> DataFrame:
        return chains.features_from_chains(
            chains.longest_chains(documents, sizes.chains_per_run, limits)
        )

    return _run_detectors(
        postings.sparkSession,
        compute_cycle_features,
        compute_lapping_features,
        compute_chain_features,
    )


def _run_detectors(
    spark: SparkSession, *detectors: Callable[[], DataFrame]
) -> DataFrame:
    combined_df, *remaining_dfs = run_concurrently(spark, detectors)
    for detector_df in remaining_dfs:
        combined_df = combined_df.join(detector_df, "doc_id", "full")
    return _with_defaults(combined_df)


def _select_measures(df: DataFrame) -> DataFrame:
    available_cols = set(df.columns)
    return df.select(
        *DOCUMENT_COLUMNS,
        *(name for name in GRAPH_FEATURES if name in available_cols),
        "chains_started"
    )


def _with_structural_features(timeline: DataFrame, run: WindowSpec) -> DataFrame:
    return with_gaps(timeline, run).withColumn(
        "total_degree", expr(" + ".join(DEGREE_COLUMNS))
    )


def _with_defaults(df: DataFrame) -> DataFrame:
    """Fill null features with 0, except ``lapping_min_diff_ratio``, where 1 indicates dissimilar amounts."""
    feature_cols = set(GRAPH_FEATURES).intersection(df.columns)
    return df.fillna(
        {name: 1 if name == "lapping_min_diff_ratio" else 0 for name in feature_cols}
    )
