"""Jobs that ingest and profile raw ledger files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallytrace.operators import profiling
from tallytrace.plans.inputs import output_folder
from tallytrace.sources import landing
from tallytrace.sources.csv_files import write_csv, write_csvs
from tallytrace.sources.tables import read_table, write_table


def explore_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each raw ledger file: row count, distinct entities, entry times and amounts.

    Also writes five reports: the column dictionary, each file's first lines, its label and type
    distribution, its top vendors, and the manipulated lines per fraud type.
    """
    jobs = (
        column_dictionary,
        key_column_preview,
        label_and_type_distribution,
        top_vendors,
        explanation_summary,
    )
    reports = {job.__name__: job(spark, data_dir) for job in jobs}
    write_csvs(spark, reports, output_folder(spark, output_dir, "explore_ledger"))
    return profiling.file_profile(read_table(spark, data_dir, "ledger_lines"))


def ingest_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed CSV files with differing schemas into a single table of named string columns.

    Records with more fields than their header are written to ``quarantine``, with file name and record number.
    """
    folder = output_folder(spark, output_dir, "ingest_ledger_files")
    records = landing.ledger_records(read_table(spark, data_dir, "ledger_files"))
    status = when(col("broken_record").isNull(), "accepted").otherwise("quarantined")
    write_table(
        records.withColumn("status", status),
        folder,
        "landed_records",
        partition_by=["status"],
    )
    landed_records = read_table(spark, folder, "landed_records")
    quarantined = landed_records.where("status = 'quarantined'").select(
        "source_file", "record_no", "broken_record"
    )
    write_csv(quarantined, folder, "quarantine")
    return landed_records.where("status = 'accepted'").drop("status", "broken_record")


def explore_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the landed CSV files and profile each as ``explore_ledger`` does, before it is added to the ledger."""
    return profiling.file_profile(
        landing.as_raw_lines(ingest_ledger_files(spark, data_dir, output_dir))
    )


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed CSV files with their type, size and shape."""
    return landing.catalog(read_table(spark, data_dir, "ledger_files"))


def column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source columns with their German and English names and their role."""
    return profiling.column_dictionary(
        read_table(spark, data_dir, "column_information")
    )


def key_column_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw lines of each file, limited to the columns used to build the graph."""
    return profiling.preview(read_table(spark, data_dir, "ledger_lines"))


def label_and_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and percentages of fraud labels and transaction types for each file."""
    return profiling.value_distribution(read_table(spark, data_dir, "ledger_lines"))


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five vendors with the most lines in each file."""
    return profiling.top_vendors(read_table(spark, data_dir, "ledger_lines"))


def explanation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manipulated lines per fraud type and list the altered fields."""
    return profiling.explanation_summary(
        read_table(spark, data_dir, "fraud_explanations")
    )


def approx_entity_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of vendors, accounts and document numbers, per file and overall."""
    return profiling.approx_cardinality(read_table(spark, data_dir, "ledger_lines"))


def approx_amount_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median line amount, per file and overall, along with the exact count and range."""
    return profiling.approx_amount_median(read_table(spark, data_dir, "ledger_lines"))
