"""Tests that late data corrects stored results and that restarts neither lose nor duplicate records."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallytrace.distributed import filesystem
from tallytrace.distributed.scratch import new_scratch_path
from tallytrace.ml.adaboost import Stump, StumpEnsemble
from tallytrace.ml.matrix import Scaling
from tallytrace.ml.models import FraudModel
from tallytrace.operators.cleaning import clean_daily_lines
from tallytrace.operators.features import MODEL_FEATURES, MAX_SCALED_MEASURES
from tallytrace.sources import change_log
from tallytrace.sources.tables import read_table
from tallytrace.streaming.activity import RapidEpisodes
from tallytrace.streaming.alerts import CircularAlerts, LappingAlerts
from tallytrace.streaming.inbox import read_inbox
from tallytrace.streaming.scores import FraudScores
from tallytrace.streaming.tables import GraphLoader, LineArchive
from tests.ledgers import as_table, make_line, write_tables


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes rows to a table's inbox and returns a stream over that inbox."""

    def write_to_inbox(table, *rows):
        inbox = tmp_path / table
        inbox.mkdir(exist_ok=True)
        file_index = len(list(inbox.iterdir()))
        pq.write_table(
            as_table(table, list(rows), first_id=100 * file_index),
            inbox / f"{file_index}.parquet",
        )
        return read_inbox(spark, str(inbox), table, files_per_batch=1)

    return write_to_inbox


@pytest.fixture
def post(spark, tmp_path, arrive):
    """Provide a helper that writes raw ledger lines to the inbox and returns a stream of cleaned lines."""
    runs_df = read_table(
        spark,
        write_tables(tmp_path / "register", ledger_lines=[make_line("", 0)]),
        "ledger_runs",
    )
    return lambda *lines: clean_daily_lines(arrive("ledger_lines", *lines), runs_df)


@pytest.fixture
def interrupt(monkeypatch):
    """Provide a helper that makes the next write to a given table fail just before it commits."""

    def fail_next_commit(table):
        original_mark_done = filesystem.mark_done

        def fail_once(spark, folder):
            if f"/{table}/" in folder:
                monkeypatch.setattr(filesystem, "mark_done", original_mark_done)
                raise InterruptedError
            original_mark_done(spark, folder)

        monkeypatch.setattr(filesystem, "mark_done", fail_once)

    return fail_next_commit


def test_lines_are_appended_exactly_once_across_restarts(spark, tmp_path, post):
    LineArchive(spark, str(tmp_path)).catch_up(
        post(make_line("a", 0), make_line("a", 0))
    )
    LineArchive(spark, str(tmp_path)).catch_up(post(make_line("b", 1)))
    assert sorted(
        row.row_id for row in LineArchive(spark, str(tmp_path)).read().collect()
    ) == [0, 1, 100]


def test_late_line_retracts_one_lapping_alert_and_raises_another(
    spark, tmp_path, post, interrupt
):
    job = LappingAlerts(spark, str(tmp_path))
    lines_df = post(
        make_line("a", 290, "100", "V1"),
        make_line("b", 310, "101", "V1"),
        make_line("c", 590, "500", "V1"),
    )
    assert job.catch_up(lines_df).select("doc1", "doc2").collect() == [("a_a", "a_b")]

    interrupt("alerts")
    with pytest.raises(StreamingQueryException):
        job.catch_up(post(make_line("a", 295, "400")))
    assert job.catch_up(lines_df).select(
        "doc1", "doc2", "amount1", "n_matches"
    ).collect() == [("a_a", "a_c", 500, 1)]
    assert dict(job.alerts().changes(1).select("doc2", "withdrawn").collect()) == {
        "a_b": True,
        "a_c": False,
    }


def test_late_intermediate_document_completes_cycle(spark, tmp_path, post):
    job = CircularAlerts(spark, str(tmp_path))
    assert (
        job.catch_up(
            post(make_line("a", 200, "-9", "A"), make_line("c", 500, "1", "A"))
        ).collect()
        == []
    )
    assert job.catch_up(post(make_line("b", 201, "1", "B"))).collect() == [
        ("a.csv", "a_c", "A", 1, 300, Decimal(-7))
    ]


def test_late_line_shifts_document_time_and_splits_episode(spark, tmp_path, post):
    job = RapidEpisodes(spark, str(tmp_path))
    lines_df = post(*(make_line(str(n), 100 + 4 * n) for n in range(9)))
    assert [row[3:] for row in job.catch_up(lines_df).collect()] == [(9, 900)]
    assert [
        row[3:] for row in sorted(job.catch_up(post(make_line("4", 96))).collect())
    ] == [(5, 600), (4, 400)]


def test_late_lines_merge_and_split_episodes_across_blocks(
    spark, tmp_path, post, interrupt
):
    job = RapidEpisodes(spark, str(tmp_path))
    seconds = [
        *range(100, 116, 4),
        *range(292, 700, 4),
        *range(704, 1000, 4),
        1190,
        1194,
        1198,
        1202,
    ]
    lines_df = post(*(make_line(str(second), second) for second in seconds))
    assert [row.n_documents for row in sorted(job.catch_up(lines_df).collect())] == [
        4,
        102,
        74,
        4,
    ]

    interrupt("episodes")
    with pytest.raises(StreamingQueryException):
        job.catch_up(post(make_line("700", 700), make_line("1198", 116)))
    assert [row.n_documents for row in sorted(job.catch_up(lines_df).collect())] == [
        5,
        177,
    ]


def test_edges_are_buffered_until_their_nodes_arrive(spark, tmp_path, arrive):
    def make_node(label, node_id):
        return {"delivery_no": 1, "node_label": label, "node_id": node_id}

    job = GraphLoader(spark, str(tmp_path))
    edges_df = arrive(
        "import_edges",
        *(
            {"start_id": "d", "end_label": "Vendor", "end_id": end_id}
            for end_id in "vvw"
        ),
    )
    loaded_df = job.catch_up(
        arrive("import_nodes", make_node("Document", "d")), edges_df
    )
    assert loaded_df.collect() == [("Document", "d", None, 0, 0)]
    loaded_df = job.catch_up(arrive("import_nodes", make_node("Vendor", "v")), edges_df)
    assert sorted(loaded_df.collect()) == [
        ("Document", "d", None, 2, 0),
        ("Vendor", "v", None, 0, 2),
    ]
    assert [row.end_id for row in job.waiting_edges().collect()] == ["w"]


def test_documents_are_scored_on_features_available_at_arrival(spark, tmp_path, post):
    lapping_stump = Stump(MODEL_FEATURES.index("lapping_pair_count"), 0.5, -5, 5)
    identity_scaling = Scaling(
        (0.0,) * len(MODEL_FEATURES), (1.0,) * len(MODEL_FEATURES)
    )
    model = FraudModel(identity_scaling, StumpEnsemble.of([lapping_stump]))
    job = FraudScores(
        spark, str(tmp_path), model, dict.fromkeys(MAX_SCALED_MEASURES, 20)
    )

    job.catch_up(post(make_line("a", 0, "100", "V1")))
    scores_df = job.catch_up(post(make_line("b", 9, "101", "V1"))).select(
        "doc_id", "alert", "scored_in_batch"
    )
    assert sorted(scores_df.collect()) == [("a_a", False, 0), ("a_b", True, 1)]


def test_micro_batches_clean_up_scratch_tables(spark, tmp_path, arrive):
    scratch_dir = new_scratch_path(spark).rpartition("/")[0]
    initial_entries = set(filesystem.entries(spark, scratch_dir))
    edges_df = arrive("import_edges")
    for node_id in range(10):
        nodes_df = arrive(
            "import_nodes",
            {"delivery_no": 1, "node_label": "Vendor", "node_id": str(node_id)},
        )
    assert (
        GraphLoader(spark, str(tmp_path))
        .start(nodes_df, edges_df, availableNow=True)
        .awaitTermination(600)
    )
    assert (
        set(filesystem.entries(spark, scratch_dir)) == initial_entries
        and len(list((tmp_path / "nodes").iterdir())) == 10
    )


@pytest.fixture
def keys_looked_up(monkeypatch):
    """Capture the key columns and key count of each change log lookup."""
    lookups = []
    original_narrow_to = change_log.narrow_to

    def narrow_to_spy(keys_df, *args):
        lookups.append((keys_df.columns, keys_df.count()))
        return original_narrow_to(keys_df, *args)

    monkeypatch.setattr(change_log, "narrow_to", narrow_to_spy)
    return lookups


def test_episodes_are_looked_up_by_block_not_by_changed_document(
    spark, tmp_path, post, keys_looked_up
):
    post(*(make_line(str(second), second) for second in range(20)))
    lines_df = post(*(make_line(str(second), second) for second in range(20, 40)))
    assert [
        row.n_documents
        for row in RapidEpisodes(spark, str(tmp_path)).catch_up(lines_df).collect()
    ] == [40]
    assert (
        max(
            n_keys
            for columns, n_keys in keys_looked_up
            if set(columns) <= {"source_file", "block"}
        )
        == 2
    )


def test_alerts_look_up_incoming_documents_only_once(
    spark, tmp_path, post, keys_looked_up
):
    post(make_line("a", 0, "100", "V0"))
    lines_df = post(
        *(
            make_line(str(number), number + 1, "101", f"V{number}")
            for number in range(20)
        )
    )
    assert LappingAlerts(spark, str(tmp_path)).catch_up(lines_df).select(
        "doc1", "doc2"
    ).collect() == [("a_a", "a_0")]
    assert [lookup for lookup in keys_looked_up if lookup[1] > 3] == [(["doc_id"], 20)]
