"""Jobs that combine detector outputs into model features or audit reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.distributed.scratch import materialize
from tallytrace.operators import cases, cycles, features, findings, lapping
from tallytrace.operators.cleaning import fraud_subset
from tallytrace.operators.graph import DocumentGraph, vendor_postings
from tallytrace.plans.formatting import document_nodes
from tallytrace.plans.inputs import (
    extract_graph,
    ledger_graph,
    ledger_postings,
    output_folder,
)
from tallytrace.schema import VENDOR_EDGE_TYPES_BY_CODE
from tallytrace.sources.csv_files import write_csv, write_csvs

LEDGER_FEATURES = "ledger_features"
EXTRACT_FEATURES = "extract_features"
FEATURE_TABLE = "graph_features"


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Run all detectors over the labelled ledger and write one row of 26 model features per document."""
    folder = output_folder(spark, output_dir, "build_feature_table")
    return export_features(
        ledger_graph(spark, data_dir), f"{folder}/{LEDGER_FEATURES}", limits
    )


def extract_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Run all detectors over the unlabelled ledger (a single multi-year timeline) and write its features."""
    folder = output_folder(spark, output_dir, "extract_feature_table")
    return export_features(
        extract_graph(spark, data_dir),
        f"{folder}/{EXTRACT_FEATURES}",
        limits,
        labelled=False,
    )


def export_features(
    graph: DocumentGraph,
    folder: str,
    limits: Thresholds = DEFAULTS,
    labelled: bool = True,
) -> DataFrame:
    """Write the feature table for ``graph`` and a per-detector summary to ``folder``; return the table.

    If ``labelled`` is true, also write the fraud rows, the class distribution and the feature means by class.
    """
    df = features.feature_table(
        features.compute_document_measures(graph, limits),
        limits,
        keep=["chains_started"],
    )
    spark = df.sparkSession
    feature_table = df.drop("chains_started")
    tables, reports = {FEATURE_TABLE: feature_table}, {
        "detectors": findings.detector_summary
    }
    if labelled:
        tables["fraud_features"] = fraud_subset(feature_table)
        reports |= {
            "classes": findings.class_distribution,
            "feature_means": findings.feature_discrimination,
        }

    def write_reports() -> None:
        aggregates = materialize(findings.tally_documents(df)).coalesce(1)
        write_csvs(
            spark,
            {name: report_fn(aggregates) for name, report_fn in reports.items()},
            f"{folder}/reports",
        )

    run_concurrently(spark, [write_reports, partial(write_csvs, spark, tables, folder)])
    return feature_table


def extract_vendor_patterns(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Find circular payments and lapping in the unlabelled ledger by mapping its type codes to edge types."""
    postings = vendor_postings(
        extract_graph(spark, data_dir, VENDOR_EDGE_TYPES_BY_CODE)
    )
    return features.vendor_pattern_features(postings, limits)


def structural_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute structural graph features per document: edge counts by type and time gaps to adjacent documents."""
    return features.structural_features(ledger_graph(spark, data_dir).documents)


def shortlist_features(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute cycle, lapping and chain features from the three review shortlists only."""
    return features.shortlist_features(ledger_graph(spark, data_dir), limits=limits)


def detector_summary(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Count matches and matched documents for each pattern detector, per run and overall."""
    counts = features.pattern_counts(ledger_graph(spark, data_dir), limits)
    return findings.detector_summary(findings.tally_documents(counts))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class imbalance between fraud and non-fraud documents."""
    return findings.class_distribution(
        findings.tally_documents(document_nodes(spark, data_dir).select("is_fraud"))
    )


def feature_discrimination(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compare feature means between fraud and non-fraud documents, and flag large differences."""
    feature_table = features.compute_ledger_features(
        ledger_graph(spark, data_dir), limits
    )
    return findings.feature_discrimination(findings.tally_documents(feature_table))


def audit_worklist(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """List the documents flagged by any detector, with the supporting findings."""
    return findings.audit_worklist(
        features.compute_document_measures(ledger_graph(spark, data_dir), limits),
        limits,
    )


def detector_hits_by_label(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Report each detector's hits by fraud type and its false positives on non-fraud documents."""
    return findings.hits_by_label(
        features.compute_document_measures(ledger_graph(spark, data_dir), limits),
        limits,
    )


def group_audit_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Merge overlapping circular payments and lapping pairs into audit cases, and write each case's documents."""
    audit_cases = cases.build_audit_cases(ledger_postings(spark, data_dir), limits)
    write_csv(
        audit_cases.documents,
        output_folder(spark, output_dir, "group_audit_cases"),
        "case_documents",
    )
    return audit_cases.summaries


def vendor_risk_profile(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Aggregate volume, known fraud, circular payments and lapping per vendor across all runs."""
    postings = ledger_postings(spark, data_dir)
    roles = cycles.cycle_roles(postings, limits), lapping.lapping_roles(
        postings, limits
    )
    return findings.vendor_risk_profile(postings, *roles)
