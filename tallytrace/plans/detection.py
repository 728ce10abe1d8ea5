"""Jobs that run a single fraud detector over the labelled ledger."""

from pyspark.sql import DataFrame, SparkSession

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.scratch import materialize
from tallytrace.operators import (
    amounts,
    chains,
    cycles,
    density,
    flows,
    features,
    graph,
    lapping,
    network,
    rings,
)
from tallytrace.plans.formatting import document_nodes, entity_edges
from tallytrace.plans.inputs import (
    ledger_graph,
    ledger_lines,
    ledger_postings,
    undated_lines,
)


def circular_payments(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Find all three-document sequences with vendor pattern A, B, A within the time window."""
    return cycles.circular_payments(ledger_postings(spark, data_dir), limits)


def shortest_circular_payments(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the 100 circular payments with the shortest duration in each run."""
    return cycles.shortest_cycles(ledger_postings(spark, data_dir), limits=limits)


def cycle_features(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute circular payment features per document: count, shortest duration and largest amount."""
    return cycles.cycle_features(
        cycles.cycle_roles(ledger_postings(spark, data_dir), limits)
    )


def lapping_pairs(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Find all pairs of documents for the same vendor that are close in time and total amount."""
    return lapping.lapping_pairs(ledger_postings(spark, data_dir), limits)


def closest_lapping_pairs(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the 500 lapping pairs with the smallest time gap across all runs."""
    return lapping.closest_pairs(ledger_postings(spark, data_dir), limits=limits)


def lapping_features(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute lapping features per document and combine them into a score from 0 to 1."""
    return lapping.lapping_features(
        lapping.lapping_roles(ledger_postings(spark, data_dir), limits), limits
    )


def rapid_chains(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Find all chains of consecutive documents entered within seconds of each other."""
    return chains.rapid_chains(document_nodes(spark, data_dir), limits)


def longest_rapid_chains(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the 100 longest rapid chains in each run."""
    return chains.longest_chains(document_nodes(spark, data_dir), limits=limits)


def chain_features(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute rapid chain features per document: longest chain, chain count and fastest chain."""
    return chains.chain_features(document_nodes(spark, data_dir), limits)


def transaction_density(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Count the documents in the one- and five-minute windows after each document, and flag bursts."""
    return density.transaction_density(document_nodes(spark, data_dir), limits)


def high_density_documents(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return only the documents followed by a burst of others within one minute."""
    return density.document_densities(document_nodes(spark, data_dir), limits).where(
        density.is_dense(limits)
    )


def vendor_bursts(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Find bursts of documents for a single vendor that are too fast for manual entry."""
    return density.vendor_bursts(ledger_postings(spark, data_dir), limits)


def amount_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline and dispersion of document totals per run, and per vendor within a run."""
    ledger = ledger_graph(spark, data_dir)
    documents = materialize(
        ledger.documents.select("doc_id", "source_file", "total_amount")
    )
    return amounts.amount_baselines(
        documents, ledger.vendor_links.join(documents, "doc_id")
    )


def amount_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of each document's total against its run and vendor baselines."""
    return features.zscore_features(ledger_graph(spark, data_dir))


def extreme_amounts(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """List the documents whose total is an outlier for their run."""
    documents = document_nodes(spark, data_dir).select(
        "doc_id", "source_file", "total_amount", "label"
    )
    return amounts.extreme_amounts(materialize(documents), limits)


def account_amount_outliers(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """List the postings whose amount is an outlier for their ledger account."""
    return amounts.account_outliers(undated_lines(spark, data_dir), limits)


def vendor_rings(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Find groups of vendors connected by payment cycles of any length."""
    return rings.vendor_rings(
        rings.vendor_transfers(
            graph.aggregate_documents(ledger_lines(spark, data_dir)), limits
        )
    )


def trace_vendor_flows(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Trace payment flows between vendors through documents that share a ledger account within the time window."""
    return flows.vendor_flows(
        ledger_postings(spark, data_dir), undated_lines(spark, data_dir), limits
    )


def fraud_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's graph distance to known fraud through shared vendors, accounts and materials."""
    return network.fraud_distance(
        document_nodes(spark, data_dir), entity_edges(spark, data_dir)
    )


def graph_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree and PageRank of every document, vendor, account and material."""
    return network.page_rank(
        document_nodes(spark, data_dir), entity_edges(spark, data_dir)
    )
