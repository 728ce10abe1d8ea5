"""Jobs that clean a ledger and transform it into graph nodes and edges."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.distributed.ordering import with_row_index
from tallytrace.distributed.scratch import materialize
from tallytrace.functions.aggregates import money_sum
from tallytrace.operators import cleaning, graph, timeline
from tallytrace.operators.extract import clean_extract
from tallytrace.plans.inputs import (
    extracted_lines,
    ledger_lines,
    ledger_session,
    output_folder,
    undated_lines,
)
from tallytrace.schema import CLEAN_LABEL, DOCUMENT
from tallytrace.sources import graph_files
from tallytrace.sources.csv_files import write_csv, write_csvs

log = logging.getLogger(__name__)

# Each ledger has its own output subdirectory, so neither overwrites the other's files.
LEDGER_IMPORT = "ledger_import"
EXTRACT_IMPORT = "extract_import"

# Uncompressed exports take about 400 bytes per line, so compress those that exceed the spreadsheet row limit.
MAX_PLAIN_LINES = 1 << 20


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the raw columns, and add labels, full timestamps and run-scoped ids."""
    return ledger_lines(spark, data_dir)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vendor coverage, unparseable amounts and times, and duplicate line ids."""
    return cleaning.quality_report(
        ledger_lines(ledger_session(spark, data_dir), data_dir)
    )


def duplicate_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate line ids, distinguishing redelivered lines from conflicting ones."""
    return cleaning.duplicate_line_ids(undated_lines(spark, data_dir))


def document_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines into one node per document, with its total amount, timestamp, type and fraud label."""
    return graph.document_nodes(ledger_lines(ledger_session(spark, data_dir), data_dir))


def entity_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vendor, account and material nodes."""
    return graph.entity_nodes(undated_lines(spark, data_dir))


def entity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed edges from documents to their vendors, accounts and materials, one per line and entity."""
    return graph.entity_edges(ledger_lines(spark, data_dir))


def temporal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge from each document to the next in its run, with the time delta between them."""
    return timeline.temporal_edges(document_nodes(spark, data_dir))


def format_ledger_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compress: bool | None = None,
) -> DataFrame:
    """Write the labelled ledger as a cleaned master file and eight graph bulk import files.

    Returns each output's row count, amount sum and fraud count, computed from the written files. Ledgers
    with more than 1,048,576 lines are written with gzip compression; set ``compress`` to override this.
    """
    folder = output_folder(spark, output_dir, "format_ledger_graph")
    lines = materialize(ledger_lines(ledger_session(spark, data_dir), data_dir))
    return export_graph(lines, f"{folder}/{LEDGER_IMPORT}", compress)


def format_extract_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the unlabelled ledger as a cleaned master file and eight graph bulk import files."""
    folder = output_folder(spark, output_dir, "format_extract_graph")
    return export_extract_graph(extracted_lines(spark, data_dir), folder).drop(
        "n_fraud"
    )


def export_extract_graph(extract: DataFrame, folder: str) -> DataFrame:
    """Clean extracted lines, assign sequential row ids in entry order, and export their graph under ``folder``."""
    indexed = with_row_index(clean_extract(extract), ["row_id"])
    lines = indexed.withColumn("row_id", col("position") + 1).drop("position")
    return export_graph(lines, f"{folder}/{EXTRACT_IMPORT}")


def export_graph(
    lines: DataFrame, folder: str, compress: bool | None = None
) -> DataFrame:
    """Write cleaned lines, their graph and two data quality reports to ``folder``; return control totals.

    ``compress`` applies to the lines and the graph. It defaults to true above ``MAX_PLAIN_LINES`` lines.
    """
    spark = lines.sparkSession
    if compress is None:
        compress = lines.count() > MAX_PLAIN_LINES
    reports = {
        "reports/cleaning": cleaning.quality_report(lines),
        "reports/labels": lines.groupBy("label").agg(count("*").alias("n_lines")),
    }
    master, written_reports, _ = run_concurrently(
        spark,
        [
            partial(write_csv, lines, folder, "master_cleaned", compress),
            partial(write_csvs, spark, reports, folder),
            lambda: write_csvs(
                spark, graph_files.annotate(_graph_tables(lines)), folder, compress
            ),
        ],
    )
    quality_metrics = written_reports["reports/cleaning"].first()
    log.info("Cleaned lines: %s", quality_metrics.asDict())
    if quality_metrics.n_duplicate_ids:
        log.warning(
            "%d lines repeat an earlier line id; they are kept",
            quality_metrics.n_duplicate_ids,
        )

    file_names = [*graph_files.NODE_FILES, *graph_files.EDGE_FILES]
    outputs = {
        name: graph_files.read_graph_file(spark, folder, name) for name in file_names
    }
    outputs["master_cleaned"] = master
    return reduce(
        DataFrame.unionByName,
        (_control_totals(name, df) for name, df in outputs.items()),
    )


def _graph_tables(lines: DataFrame) -> dict[str, DataFrame]:
    documents = materialize(graph.document_nodes(lines))
    doc_nodes = documents.withColumnsRenamed(
        {"doc_id": "node_id", "doc_number": "name"}
    )
    edge_renames = {"doc_id": "start_id", "start_doc": "start_id", "end_doc": "end_id"}
    doc_edges = timeline.temporal_edges(documents).withColumnsRenamed(edge_renames)
    nodes = {
        name: doc_nodes if label == DOCUMENT else graph.entity_nodes(lines, [label])
        for name, (label, _) in graph_files.NODE_FILES.items()
    }
    edges = {
        name: (
            doc_edges
            if label == DOCUMENT
            else graph.entity_edges(lines, [label]).withColumnsRenamed(edge_renames)
        )
        for name, (label, _) in graph_files.EDGE_FILES.items()
    }
    return nodes | edges


def _control_totals(name: str, df: DataFrame) -> DataFrame:
    amount = next(
        (col(column) for column in ("amount", "total_amount") if column in df.columns),
        lit(0),
    )
    is_fraud = col("label") != CLEAN_LABEL if "label" in df.columns else lit(False)
    return df.agg(
        lit(name).alias("output_name"),
        count("*").alias("n_rows"),
        money_sum(amount).alias("amount_sum"),
        count_if(is_fraud).alias("n_fraud"),
    )
