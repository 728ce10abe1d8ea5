"""Shared job inputs and output directory resolution."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallytrace.distributed.joins import estimate_size
from tallytrace.distributed.scratch import materialize, new_output_path
from tallytrace.ml.matrix import build_feature_matrix
from tallytrace.operators import extract
from tallytrace.operators.cleaning import clean_daily_lines, standardize
from tallytrace.operators.features import MODEL_FEATURES, compute_ledger_features
from tallytrace.operators.graph import DocumentGraph, vendor_postings
from tallytrace.schema import VENDOR_EDGE_TYPES
from tallytrace.session import with_small_tasks
from tallytrace.sources.feature_files import FeatureTable, read_feature_table
from tallytrace.sources.tables import read_table

log = logging.getLogger(__name__)


def ledger_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Return a session tuned so each partition of the labelled ledger can be sorted or aggregated in memory."""
    return with_small_tasks(
        spark, estimate_size(read_table(spark, data_dir, "ledger_lines"))
    )


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines of the labelled ledger."""
    return clean_daily_lines(
        read_table(spark, data_dir, "ledger_lines"),
        read_table(spark, data_dir, "ledger_runs"),
    )


def undated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ledger lines without run date and type, avoiding the join to ``ledger_runs``."""
    return standardize(read_table(spark, data_dir, "ledger_lines"))


def ledger_graph(spark: SparkSession, data_dir: str) -> DocumentGraph:
    """Build the graph of documents and vendor edges for the labelled ledger."""
    return DocumentGraph.from_lines(
        ledger_lines(ledger_session(spark, data_dir), data_dir)
    )


def ledger_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor postings of the labelled ledger."""
    return vendor_postings(ledger_graph(spark, data_dir))


def ledger_features(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> FeatureTable:
    """Read the feature table from ``features_path`` if given, otherwise compute it from the labelled ledger."""
    if features_path:
        return read_feature_table(spark, features_path)
    return FeatureTable(
        compute_ledger_features(ledger_graph(spark, data_dir)), list(MODEL_FEATURES)
    )


def ledger_matrix(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> DataFrame:
    """Build the feature matrix from ``ledger_features``."""
    return build_feature_matrix(*ledger_features(spark, data_dir, features_path))


def extracted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw vendor lines of the unlabelled ledger."""
    return extract.vendor_lines(
        read_table(spark, data_dir, "bkpf"), read_table(spark, data_dir, "bseg")
    )


def extract_graph(
    spark: SparkSession,
    data_dir: str,
    vendor_edge_types: Mapping[str, str] = VENDOR_EDGE_TYPES,
) -> DocumentGraph:
    """Build the graph of documents and vendor edges for the unlabelled ledger."""
    return DocumentGraph.from_lines(
        extract.clean_extract(materialize(extracted_lines(spark, data_dir))),
        vendor_edge_types,
    )


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given, otherwise a new shared output path named after the job."""
    folder = output_dir or new_output_path(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder
