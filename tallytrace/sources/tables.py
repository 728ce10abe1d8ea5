"""The Parquet tables that jobs read and write, and their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallytrace.distributed import filesystem

SCHEMAS = {
    "ledger_lines": """
        row_id bigint, source_file string, belegnummer string, belegposition string, kreditor string,
        sachkonto string, material string, buchungsschluessel string, soll_haben_kennz string,
        transaktionsart string, betrag_hauswaehr string, erfassungsuhrzeit string, label string,
        kostenstelle string, hauptbuchkonto string, betrag string, received_at timestamp
    """,
    "ledger_runs": "source_file string, dataset_type string, run_date date",
    "fraud_explanations": """
        expls_file string, belegnummer string, belegposition string, label string, kreditor string,
        sachkonto string, material string, betrag_hauswaehr string, betrag string, menge string
    """,
    "ledger_files": "file_name string, file_text string",
    "column_information": "row_no bigint, cells array<string>",
    "bkpf": """
        belnr string, mandt string, bukrs string, gjahr string, blart string, cpudt string,
        cputm string, bktxt string
    """,
    "bseg": """
        belnr string, mandt string, bukrs string, gjahr string, buzei string, hkont string,
        lifnr string, matnr string, dmbtr decimal(18,2), shkzg string, ktosl string, sgtxt string
    """,
    "import_nodes": """
        row_id bigint, delivery_no int, node_label string, node_id string, node_name string,
        total_amount string, line_count string, posted_at string, transaction_type string,
        label string, is_fraud string, source_file string, dataset_type string
    """,
    "import_edges": """
        row_id bigint, delivery_no int, start_id string, end_label string, end_id string,
        edge_type string, amount string, debit_credit string, posting_key string, posted_at string,
        label string, is_fraud string, time_delta_seconds string, source_file string
    """,
    "trial_scores": "doc_id string, model_name string, fold int, is_fraud int, score double, prediction int",
    "model_matrix": "doc_id string, is_fraud int, features array<double>",
    "held_out_scores": "doc_id string, model_name string, fold int, is_fraud int, score double, prediction int",
    "landed_records": """
        source_file string, record_no bigint, doc_number string, line_position string, vendor_id string,
        gl_account_id string, material_id string, posting_key string, debit_credit string,
        transaction_type string, amount string, timestamp string, label string, cost_centre string,
        gl_account_alt string, amount_alt string, broken_record string, status string
    """,
    "quarantine": "source_file string, record_no bigint, broken_record string",
    "file_register": """
        file_name string, kind string, size_bytes bigint, n_stored bigint, n_set_aside bigint, amount_sum decimal(28,2)
    """,
    "graph_nodes": """
        node_id string, name string, total_amount decimal(28,2), line_count bigint, timestamp timestamp,
        transaction_type string, label string, is_fraud int, source_file string, dataset_type string,
        node_label string
    """,
    "graph_edges": """
        row_id bigint, start_id string, end_id string, edge_type string, amount decimal(18,2),
        debit_credit string, posting_key string, timestamp timestamp, label string, is_fraud int,
        time_delta_seconds double, source_file string, end_label string
    """,
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return ``<data_dir>/<name>.parquet``, which must exist as a file or a directory."""
    path = f"{data_dir}/{name}.parquet"
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(
            f"The table {name!r} is missing: nothing found at {path}"
        )
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, data_dir, name))


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the table ``name`` in ``output_dir`` with ``df``, conformed to the declared schema."""
    path = filesystem.get_safe_output_path(
        df.sparkSession, output_dir, f"{name}.parquet"
    )
    writer = df.to(StructType.fromDDL(SCHEMAS[name])).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
