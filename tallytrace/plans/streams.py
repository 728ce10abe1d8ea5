"""Streaming jobs, backfilled from the stored tables in micro-batches.

Each job returns its persisted result when the stream terminates. Rerunning with the same ``output_dir`` resumes
the job and processes rows added since the last run. For live input, pass a stream from ``read_inbox`` to the jobs
in ``tallytrace.streaming`` instead.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.ml.learners import balanced_boosting
from tallytrace.ml.matrix import build_feature_matrix
from tallytrace.ml.models import FraudModel, with_holdout
from tallytrace.operators.cleaning import clean_daily_lines
from tallytrace.operators.extract import BOOK_KEY, vendor_lines
from tallytrace.operators.features import (
    feature_table,
    compute_document_measures,
    compute_maxima,
)
from tallytrace.plans.inputs import ledger_graph, output_folder
from tallytrace.sources.tables import read_table
from tallytrace.streaming.activity import PostingDensity, RapidEpisodes
from tallytrace.streaming.alerts import CircularAlerts, LappingAlerts
from tallytrace.streaming.base import StreamJob
from tallytrace.streaming.inbox import replay
from tallytrace.streaming.scores import FraudScores
from tallytrace.streaming.tables import DocumentNodes, GraphLoader, LineArchive


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming lines and append each exactly once to the output table."""
    return _run_ledger_stream(
        LineArchive(spark, output_folder(spark, output_dir, "stream_clean_lines")),
        data_dir,
    )


def stream_document_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one node per document as its lines arrive, with no cutoff for late data."""
    return _run_ledger_stream(
        DocumentNodes(spark, output_folder(spark, output_dir, "stream_document_nodes")),
        data_dir,
    )


def stream_posting_density(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each run's posting rate per minute and flag high-volume minutes."""
    return _run_ledger_stream(
        PostingDensity(
            spark, output_folder(spark, output_dir, "stream_posting_density")
        ),
        data_dir,
    )


def stream_rapid_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize consecutive rapid postings into maximal episodes."""
    return _run_ledger_stream(
        RapidEpisodes(spark, output_folder(spark, output_dir, "stream_rapid_episodes")),
        data_dir,
    )


def stream_lapping_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit lapping alerts as lines arrive, and update or retract them when late data changes a document."""
    return _run_ledger_stream(
        LappingAlerts(spark, output_folder(spark, output_dir, "stream_lapping_alerts")),
        data_dir,
    )


def stream_circular_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for every document that completes an A-B-A vendor cycle, regardless of arrival order."""
    return _run_ledger_stream(
        CircularAlerts(
            spark, output_folder(spark, output_dir, "stream_circular_alerts")
        ),
        data_dir,
    )


def stream_fraud_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming document using point-in-time features, and alert on likely fraud.

    The model is trained on the stored ledger with the first fold held out. ``held_out`` marks that fold,
    which can be used to evaluate the streamed scores against ``is_fraud``.
    """
    measures_df = compute_document_measures(ledger_graph(spark, data_dir))
    maxima = compute_maxima(measures_df)
    matrix = with_holdout(
        build_feature_matrix(feature_table(measures_df, peaks=maxima))
    )
    model = FraudModel.train(matrix.where("NOT held_out"), balanced_boosting)
    job = FraudScores(
        spark, output_folder(spark, output_dir, "stream_fraud_scores"), model, maxima
    )
    return _run_ledger_stream(job, data_dir).join(matrix.drop("features"), "doc_id")


def stream_graph_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load nodes and edges as they arrive, buffering edges until both endpoints exist."""
    folder = output_folder(spark, output_dir, "stream_graph_load")
    arrivals = dict.fromkeys(("import_nodes", "import_edges"), col("delivery_no"))
    return GraphLoader(spark, folder).catch_up(
        *_replay_all(spark, data_dir, arrivals, folder)
    )


def stream_extract_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 4
) -> DataFrame:
    """Run a stream-stream join of headers and line items, and append the resulting vendor lines."""
    folder = output_folder(spark, output_dir, "stream_extract_lines")
    # These tables have no arrival timestamp, so each is replayed in an independent pseudo-random order.
    arrivals = {"bkpf": F.hash("belnr"), "bseg": F.hash("belnr", "buzei")}
    lines_df = vendor_lines(
        *_replay_all(spark, data_dir, arrivals, folder), shards=shards
    )
    return LineArchive(spark, folder).catch_up(lines_df.drop(*BOOK_KEY))


def _run_ledger_stream(job: StreamJob, data_dir: str) -> DataFrame:
    raw_df = replay(
        job.spark, data_dir, "ledger_lines", unix_seconds("received_at"), job.folder
    )
    return job.catch_up(
        clean_daily_lines(raw_df, read_table(job.spark, data_dir, "ledger_runs"))
    )


def _replay_all(
    spark: SparkSession, data_dir: str, arrivals: dict[str, Column], folder: str
) -> list[DataFrame]:
    replay_tasks = [
        partial(replay, spark, data_dir, table, order_col, folder)
        for table, order_col in arrivals.items()
    ]
    return run_concurrently(spark, replay_tasks)
