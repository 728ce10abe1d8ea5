"""Audit cases: connected components of documents linked by overlapping circular payments and lapping pairs.

The match count is cubic in the number of documents per window, so matches are never enumerated. Both detectors emit
a few edges per posting that preserve connectivity, and each case's match counts come from its documents' roles.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, timestamp_seconds, when

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.components import connected_components
from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.distributed.scratch import materialize
from tallytrace.functions.aggregates import count_sum, money_sum
from tallytrace.operators.cycle_links import cycle_links
from tallytrace.operators.cycles import cycle_roles
from tallytrace.operators.lapping import lapping_links, lapping_roles


class AuditCases(NamedTuple):
    """One ``summaries`` row per case and one ``documents`` row per member. ``case_id`` is the minimum ``doc_id``."""

    summaries: DataFrame
    documents: DataFrame


def build_audit_cases(postings: DataFrame, limits: Thresholds = DEFAULTS) -> AuditCases:
    """Group matched documents into cases. Each match belongs to exactly one case, and each case to one run."""

    def run_detector(
        find_roles: Callable[..., DataFrame], find_links: Callable[..., DataFrame]
    ) -> list[DataFrame]:
        detector_roles = materialize(find_roles(postings, limits))
        detector_links = materialize(find_links(postings, detector_roles, limits))
        return [
            detector_roles.select("doc_id", "vendor_id", "role", "n_matches"),
            detector_links,
        ]

    detectors = [
        partial(run_detector, cycle_roles, cycle_links),
        partial(run_detector, lapping_roles, lapping_links),
    ]
    roles, links = (
        cycles.union(lapping)
        for cycles, lapping in zip(*run_concurrently(postings.sparkSession, detectors))
    )
    case_assignments = connected_components(links).toDF("doc_id", "case_id")

    document_cols = (
        "doc_id",
        "source_file",
        timestamp_seconds("second").alias("timestamp"),
        "total_amount",
    )
    documents = materialize(
        case_assignments.join(postings, "doc_id")
        .select("case_id", *document_cols)
        .distinct()
    )
    document_stats = documents.groupBy("case_id", "source_file").agg(
        count("*").alias("n_documents"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        money_sum("total_amount").alias("amount_sum"),
    )
    start_roles = {"n_cycles": "start", "n_lapping_pairs": "first"}
    match_counts = (
        count_sum(when(col("role") == role, col("n_matches"))).alias(name)
        for name, role in start_roles.items()
    )
    match_stats = roles.join(case_assignments, "doc_id").groupBy("case_id")
    match_stats = match_stats.agg(
        *match_counts, count_distinct("vendor_id").alias("n_vendors")
    )
    return AuditCases(document_stats.join(match_stats, "case_id"), documents)
