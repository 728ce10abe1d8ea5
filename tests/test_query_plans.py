"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tallytrace.distributed import joins
from tallytrace.ml.oversampling import oversample
from tallytrace.ml.training_set import training_set
from tallytrace.operators import network, rings
from tallytrace.plans import detection, exploration, features, formatting
from tallytrace.session import session_settings
from tallytrace.sources import sorted_files
from tallytrace.sources.change_log import ChangeLog, scope_by_keys
from tallytrace.streaming.inbox import replay
from tallytrace.streaming.layouts import BLOCK_KEY, BY_DOCUMENT, BY_NODE, BY_TIME
from tests.comparison import assert_same_rows, count_scanned_rows
from tests.ledgers import EDGE_CASE_STRINGS, make_line, write_tables


def get_query_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every intermediate table written during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.mark.parametrize(
    "job",
    [features.audit_worklist, detection.circular_payments, detection.lapping_pairs],
)
def test_plans_avoid_cross_joins_row_udfs_and_run_wide_windows(
    spark, small_data, written_plans, job
):
    plans = "\n".join([get_query_plan(job(spark, small_data)), *written_plans])
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    for window_spec in re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plans
    ):
        assert re.search(r"(block|second)#\w+,", window_spec)


def test_scans_prune_unused_columns(spark, small_data):
    plan = get_query_plan(formatting.entity_nodes(spark, small_data))
    assert (
        "struct<row_id:bigint,source_file:string,kreditor:string,sachkonto:string,material:string>"
        in plan
    )


def test_edges_need_no_shuffle_and_documents_shuffle_once(spark, small_data):
    assert (
        get_query_plan(formatting.entity_edges(spark, small_data)).count(
            "hashpartitioning"
        )
        == 0
    )
    assert (
        get_query_plan(formatting.document_nodes(spark, small_data)).count(
            "hashpartitioning"
        )
        == 1
    )


def test_per_file_limit_is_applied_before_shuffle(spark, small_data):
    assert "row_number(), 5, Partial" in get_query_plan(
        exploration.key_column_preview(spark, small_data)
    )


@pytest.mark.parametrize(("columns", "n_rows"), [(["doc_id"], 1), (BLOCK_KEY, 5)])
def test_change_log_lookup_reads_one_file(
    spark, tmp_path, monkeypatch, columns, n_rows
):
    monkeypatch.setattr(sorted_files, "ROWS_PER_FILE", 10)
    key_exprs = (
        "concat(id % 4, '_', id) AS doc_id",
        "string(id % 4) AS source_file",
        "id % 5 * 3600 AS block",
    )
    df = spark.range(100).selectExpr(*key_exprs)
    log = ChangeLog(spark, str(tmp_path), df.schema, df.columns, [BY_DOCUMENT, BY_TIME])
    log.upsert(0, df)
    result_df = log.read(scope_by_keys(df.where("doc_id = '3_7'"), *columns))
    assert (len(result_df.inputFiles()), result_df.count(), log.read().count()) == (
        1,
        n_rows,
        100,
    )


def test_rows_scanned_for_small_lookup_stay_flat_as_store_grows_tenfold(
    spark, tmp_path
):
    def create_nodes(size):
        return spark.range(size).selectExpr(
            "format_string('run%04d_%04d', id div 1000, id % 1000) AS node_id", "id"
        )

    scanned_counts = []
    for size in (50_000, 500_000):
        log = ChangeLog(
            spark, f"{tmp_path}/{size}", create_nodes(0).schema, ["node_id"], [BY_NODE]
        )
        log.upsert(0, create_nodes(size))
        result_df = log.read(
            scope_by_keys(create_nodes(size).where(f"id % {size // 4} < 50"), "node_id")
        )
        assert result_df.count() == 200
        scanned_counts.append(count_scanned_rows(result_df))
    assert scanned_counts[1] <= 1.3 * scanned_counts[0] < 10_000


def test_lookup_finds_scattered_and_edge_case_keys_beyond_fence_and_range_limits(
    spark, tmp_path, monkeypatch
):
    for name, limit in {
        "ROWS_PER_FILE": 150,
        "ROWS_PER_PAGE": 10,
        "MAX_FENCES": 8,
        "MAX_PUSHED_RANGES": 3,
    }.items():
        monkeypatch.setattr(sorted_files, name, limit)
    keys = [
        None,
        "",
        *EDGE_CASE_STRINGS,
        *("x" * 200 + suffix for suffix in "ab"),
        *map(str, range(2000)),
    ]
    df = spark.createDataFrame(list(enumerate(keys)), "id long, node_id string")
    log = ChangeLog(spark, str(tmp_path), df.schema, ["node_id"], [BY_NODE])
    for batch_id, predicate in enumerate(["id % 2 = 0", "false", "id % 2 = 1"]):
        log.upsert(batch_id, df.where(predicate))
    lookup_df = df.where("id < 15 OR id % 97 = 0")
    assert_same_rows(log.read(scope_by_keys(lookup_df, "node_id")), lookup_df.dropna())
    assert log.read(scope_by_keys(lookup_df.limit(0), "node_id")).count() == 0


def create_two_chained_runs(spark):
    """Return documents and edges for two runs, each chained by shared accounts, with one vendor linking their ends."""
    documents_df = spark.range(40, numPartitions=1).selectExpr(
        "string(100 + id) AS doc_id", "int(id = 0) AS is_fraud"
    )
    account_args = "string(id + id div 20), 'Account', string(id + id div 20 + 1)"
    endpoints_expr = f"stack(3, 'Account', {account_args}, 'Vendor', if(id IN (19, 20), 'V', NULL)) AS (end_label, end_id)"
    return (
        documents_df,
        spark.range(40, numPartitions=1)
        .selectExpr("string(100 + id) AS doc_id", endpoints_expr)
        .dropna(),
    )


def test_page_rank_exchanges_only_nodes_shared_between_blocks(spark, monkeypatch):
    expected = {
        row[:3]: row.centrality
        for row in network.page_rank(
            *create_two_chained_runs(spark), iterations=3
        ).collect()
    }
    monkeypatch.setattr(network, "LINKS_PER_SHARD", 50)
    monkeypatch.setattr(network, "PASSES_PER_CHECKPOINT", 2)
    assert (
        0
        < network._shared_node_replicas(
            network._partition_into_blocks(*create_two_chained_runs(spark))[1]
        ).count()
        <= 12
    )
    rows = network.page_rank(*create_two_chained_runs(spark), iterations=3).collect()
    assert len(rows) == 83 and {
        row[:3]: row.centrality for row in rows
    } == pytest.approx(expected, rel=1e-12)


def test_fraud_distance_iterates_per_block_not_per_hop(
    spark, written_plans, monkeypatch
):
    monkeypatch.setattr(network, "LINKS_PER_SHARD", 30)
    rows = network.fraud_distance(*create_two_chained_runs(spark)).collect()
    assert sorted(rows) == [(str(100 + hops), hops, "100") for hops in range(40)]
    assert len(written_plans) < 15


def test_ring_detection_does_not_broadcast_full_vendor_table(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = joins.F.broadcast
    monkeypatch.setattr(
        joins.F,
        "broadcast",
        lambda df: broadcast_sizes.append(df.count()) or original_broadcast(df),
    )
    endpoint_exprs = ("string(id) AS payer", "string(id ^ 1) AS payee")
    transfers_df = spark.range(600, numPartitions=1).selectExpr(
        "'a.csv' AS source_file", *endpoint_exprs, "1L AS n_transfers"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert [
            row.ring_size for row in rings.vendor_rings(transfers_df).collect()
        ] == [2] * 600
    assert max(broadcast_sizes) < 8


def test_only_lines_with_duplicate_ids_are_compared_in_full(
    spark, tmp_path, written_plans
):
    lines = [
        make_line("once", 1),
        make_line("again", 1),
        make_line("again", 1),
        make_line("clash", 1),
        make_line("clash", 1, "7"),
    ]
    duplicates_df = formatting.duplicate_line_ids(
        spark, write_tables(tmp_path, ledger_lines=lines)
    )
    assert sorted(duplicates_df.collect()) == [
        ("a_again_1", 2, 1, 2),
        ("a_clash_1", 2, 2, 4),
    ]
    assert (
        "struct<source_file:string,belegnummer:string,belegposition:string>"
        in written_plans[0]
    )
    assert "LeftSemi" in get_query_plan(duplicates_df)


def test_preview_ranks_ids_before_sorting_full_rows(spark, tmp_path, written_plans):
    lines = [make_line(str(n), n, run="b.csv" if n == 2 else "a.csv") for n in range(9)]
    preview_df = exploration.key_column_preview(
        spark, write_tables(tmp_path, ledger_lines=lines)
    )
    expected = [
        *(("a.csv", *entry) for entry in enumerate("01345", start=1)),
        ("b.csv", 1, "2"),
    ]
    assert (
        sorted(preview_df.select("source_file", "line_no", "belegnummer").collect())
        == expected
    )
    assert "struct<row_id:bigint,source_file:string>" in written_plans[0]


def test_scattered_key_lookup_codegen_stays_within_jvm_compile_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sorted_files, "ROWS_PER_PAGE", 10)
    df = spark.range(3000).selectExpr("string(id) AS node_id", "id")
    log = ChangeLog(spark, str(tmp_path), df.schema, ["node_id"], [BY_NODE])
    log.upsert(0, df)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = log.read(scope_by_keys(df.where("id % 29 = 0"), "node_id"))
        generated_code = spark._jvm.PythonSQLUtils.explainString(
            result_df._jdf.queryExecution(), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 4000
    assert_same_rows(result_df, df.where("id % 29 = 0"))


def test_backfill_preserves_batches_and_shuffles_only_those_in_few_splits(
    spark, tmp_path, written_plans
):
    n_splits = spark.sparkContext.defaultParallelism
    batches = []
    ids_df = spark.range(100 * n_splits, numPartitions=n_splits)
    nodes_df = ids_df.selectExpr(
        "id AS row_id", "int(if(id < 90, 1, id % 2 * 2)) AS delivery_no"
    )
    nodes_df.write.save(f"{tmp_path}/import_nodes.parquet")
    stream_df = replay(
        spark, str(tmp_path), "import_nodes", col("delivery_no"), str(tmp_path)
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(
            sorted(row[:2] for row in batch_df.collect())
        )
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert batches == [
        sorted(nodes_df.where(col("delivery_no") == delivery_no).collect())
        for delivery_no in range(3)
    ]
    assert ["Exchange" in plan for plan in written_plans] == [
        False,
        n_splits > 1,
        False,
    ]


def create_imbalanced_matrix(spark):
    column_exprs = (
        "string(id) AS doc_id",
        "int(id < 4) AS is_fraud",
        "array(double(id), double(id % 3)) AS features",
    )
    return spark.range(30, numPartitions=2).selectExpr(*column_exprs)


def test_oversampled_rows_are_cached_without_intermediate_write(spark, written_plans):
    with training_set(create_imbalanced_matrix(spark)) as training:
        assert (training.n_clean, training.n_fraud, training.rows.count()) == (
            26,
            26,
            52,
        )
    assert not any("row_key" in plan for plan in written_plans)


def test_synthetic_rows_are_generated_without_higher_order_functions(spark):
    balanced_df = oversample(create_imbalanced_matrix(spark))
    assert "lambdafunction" not in get_query_plan(balanced_df)
    rows = balanced_df.collect()
    features_by_doc = {row.doc_id: row.features for row in rows}
    synthetic_rows = [row for row in rows if row.doc_id is None]
    assert len(synthetic_rows) == 22
    for row in synthetic_rows:
        feature_pairs = zip(
            features_by_doc[row.base_doc], features_by_doc[row.neighbour_doc]
        )
        assert row.features == [
            base + row.fraction * (neighbour - base)
            for base, neighbour in feature_pairs
        ]
