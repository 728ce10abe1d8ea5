"""Tests for landed files, CSV outputs, stored tables and change logs. All input data is synthetic."""

from datetime import UTC, datetime
from decimal import Decimal
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tallytrace.distributed.filesystem import list_files
from tallytrace.plans.exploration import (
    dataset_catalog,
    explore_landed_files,
    ingest_ledger_files,
)
from tallytrace.plans.formatting import LEDGER_IMPORT, format_ledger_graph
from tallytrace.schema import LEDGER_FIELDS
from tallytrace.sources import change_log, landing
from tallytrace.sources.change_log import ChangeLog
from tallytrace.sources.csv_files import write_csv
from tallytrace.sources.csv_folder import compute_file_shapes
from tallytrace.sources.exports import read_ledger_csv
from tallytrace.sources.tables import read_table
from tests.comparison import assert_same_rows, parse_csv_records, read_output_records
from tests.ledgers import EDGE_CASE_STRINGS, write_files, write_tables

LANDING_FILES = {
    "reordered.csv": (
        '﻿"Label",Extra,Belegnummer\r\n\r\n"a,""b""\r\nc",x,007\r\n,,\r\n"",y\r\n1,2,3,4\r\n \r\nback\\,z,9'
    ),
    "long.csv": 'Belegnummer,Kreditor\n1,"' + 'x"",\n' * 50_000 + '"\n',
    "header only.csv": "\n\nBelegnummer\n",
    "empty.csv": "",
    "only_mark.csv": "\ufeff",
    "b_expls.csv": "Label\nX\n",
    "column_information.csv": "0,1\n",
    "upper.CSV": "Belegnummer\n1\n",
    "_b.csv": "Belegnummer,Betrag Hauswaehr\n1,2.5\n2,3,4\n",
    ".c.csv": "Belegnummer\n1\n",
    "_b_expls.csv": "Label\nX\nY,Z\n",
    "d [1]*{a,b}.csv": "Belegnummer\n1\n",
    "at 10:30.csv": "Belegnummer\n1\n",
    "wide.csv": "," * 99
    + "Belegnummer\n"
    + "".join("x," * size + "7\n" for size in (63, 99, 100)),
}


@pytest.fixture
def landed(spark, small_data, tmp_path):
    files = pq.read_table(f"{small_data}/ledger_files.parquet").to_pylist()
    files += [
        {"file_name": name, "file_text": text} for name, text in LANDING_FILES.items()
    ]
    data_files = [
        f
        for f in files
        if f["file_name"].endswith(".csv")
        and f["file_name"] != "column_information.csv"
    ]
    return write_tables(tmp_path / "in", ledger_files=files), {
        f["file_name"]: f["file_text"] for f in data_files
    }


def test_ingestion_matches_python_csv_module(spark, landed, tmp_path):
    data_dir, files = landed
    valid_rows, malformed_rows = [], []
    for name, text in files.items():
        header, *records = (
            parse_csv_records(text) if "_expls" not in name else None
        ) or [[]]
        for record_no, record in enumerate(records, 1):
            fields = [
                dict(zip(header, record)).get(field.header) or None
                for field in LEDGER_FIELDS
            ]
            (malformed_rows if len(record) > len(header) else valid_rows).append(
                (name, record_no, *fields)
            )

    assert sorted(
        ingest_ledger_files(spark, data_dir, str(tmp_path)).collect()
    ) == sorted(valid_rows)
    quarantined = [
        (row["source_file"], int(row["record_no"]))
        for row in read_output_records(tmp_path / "quarantine")
    ]
    assert sorted(quarantined) == sorted(row[:2] for row in malformed_rows) != []


@pytest.mark.parametrize("plant", ["W1", '"two\nlines"'])
def test_exports_with_different_schemas_are_read_in_file_order(spark, tmp_path, plant):
    (tmp_path / "b +1.csv").write_text(
        f'Betrag Hauswaehr,Werk,Belegnummer\n"1,5",{plant},007\n1,2,3,4\n'
    )
    (tmp_path / "a.csv").write_text(
        "Belegnummer\n" + "".join(f"{number}\n" for number in range(900))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_ledger_csv(session, [str(path) for path in tmp_path.iterdir()])
    assert sorted(
        lines_df.select(
            "row_id", "source_file", "belegnummer", "betrag_hauswaehr"
        ).collect()
    ) == [
        *((number, "a.csv", str(number), None) for number in range(900)),
        (900, "b +1.csv", "007", "1,5"),
    ]


@pytest.mark.parametrize("split_bytes", [40, 1 << 20])
def test_unescaped_quote_does_not_merge_records(spark, tmp_path, split_bytes):
    values = [
        '5" pipe',
        "plain",
        '"two\nlines"',
        '"a" b"c',
        '"\n""\n\n,"',
        'x""',
        '"a,\n"',
        '"b\n",7" bolt',
        '",\n,"',
    ]
    text = "Belegnummer,Kreditor,Werk\n" + "".join(
        f"{n},{value}\n" for n, value in enumerate(values * 3)
    )
    (tmp_path / "a.csv").write_text(text)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    expected = [
        (record_no, *record[:2], None)
        for record_no, record in enumerate(parse_csv_records(text))
    ][1:]
    assert len(expected) == 3 * len(values)

    records_df = landing.ledger_records(
        spark.createDataFrame([("a.csv", text)], ["file_name", "file_text"])
    )
    assert (
        sorted(
            records_df.select(
                "record_no", "doc_number", "vendor_id", "broken_record"
            ).collect()
        )
        == expected
    )
    # Spark's CSV reader keeps a field verbatim when text follows its closing quote.
    expected = [
        (*keys, '"a" b"c' if vendor == 'a b"c' else vendor, None)
        for *keys, vendor, _ in expected
    ]
    lines_df = read_ledger_csv(session, [str(tmp_path)], keep_broken=True)
    assert (
        sorted(
            lines_df.select(
                "record_no", "belegnummer", "kreditor", "broken_record"
            ).collect()
        )
        == expected
    )


def test_record_with_unclosed_quote_is_flagged_with_its_raw_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Belegnummer,Kreditor\n1,"open\n2,"b"\n3,c\n4,"open\n5,e'
    )
    lines_df = read_ledger_csv(spark, [str(tmp_path)], keep_broken=True).select(
        "belegnummer", "broken_record"
    )
    assert sorted(lines_df.collect()) == [
        ("1", '1,"open\n2,"b"'),
        ("3", None),
        ("4", '4,"open\n5,e'),
    ]


def test_landed_files_are_profiled_like_ledger_files(spark, tmp_path):
    files = [
        {
            "file_name": "a.csv",
            "file_text": "Erfassungsuhrzeit,Betrag Hauswaehr\n09:00:00,1\n08:00:00,4\n,x",
        }
    ]
    (profile,) = explore_landed_files(
        spark, write_tables(tmp_path, ledger_files=files)
    ).collect()
    assert profile == (
        "a.csv",
        3,
        0,
        0,
        0,
        2,
        1,
        ["09:00:00", "08:00:00"],
        1,
        4,
        2.5,
        2.5,
    )


def test_csv_output_round_trips_all_values(spark, tmp_path):
    timestamp = datetime(2026, 3, 8, 2, 30, tzinfo=UTC)
    rows = [
        (text, Decimal("-0.01"), timestamp, 0.1 + 0.2, text)
        for text in EDGE_CASE_STRINGS
    ] + [(None,) * 5]
    df = spark.createDataFrame(
        rows,
        "first string, amount decimal(18,2), at timestamp, share double, last string",
    )
    assert_same_rows(write_csv(df, str(tmp_path), "output"), df)
    assert [record["last"] for record in read_output_records(tmp_path / "output")] == [
        *EDGE_CASE_STRINGS,
        "",
    ]


def test_write_csv_does_not_overwrite_non_spark_files(spark, tmp_path):
    (tmp_path / "reports").mkdir()
    (tmp_path / "reports" / "notes.txt").write_text("keep")
    for name in ("reports", "reports/notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(spark.range(1), str(tmp_path), name)
    assert (tmp_path / "reports" / "notes.txt").read_text() == "keep"


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'bkpf' is missing"):
        read_table(spark, str(tmp_path), "bkpf")


def test_change_log_applies_each_batch_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "BATCHES_PER_SNAPSHOT", 2)
    log = ChangeLog(spark, str(tmp_path), "key string, value int", ["key"])

    def create_batch(**values):
        return spark.createDataFrame(list(values.items()), "key string, value int")

    assert log.read().collect() == []
    log.upsert(1, create_batch(a=1, b=2, c=3, z=9))
    log.upsert(1, create_batch(a=100))
    log.replace(
        2,
        create_batch(a=1, b=None, d=4),
        lambda stored_df: stored_df.where("key < 'z'"),
    )
    assert sorted(log.changes(2).collect()) == [
        ("b", None, False),
        ("c", 3, True),
        ("d", 4, False),
    ]

    with pytest.raises(Exception, match="interrupted"):
        log.upsert(
            5,
            create_batch(a=0).selectExpr(
                "key", "int(raise_error('interrupted')) AS value"
            ),
        )
    assert log.batches() == [1, 2]
    log.upsert(5, create_batch(c=30))
    assert dict(log.read().collect()) == {"a": 1, "b": None, "c": 30, "d": 4, "z": 9}
    assert dict(log.read(before=2).collect()) == {"a": 1, "b": 2, "c": 3, "z": 9}
    with pytest.raises(ValueError, match="too late"):
        log.upsert(4, create_batch(a=0))


def test_list_files_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    names = [
        "_a.csv",
        ".b.crc",
        "c 100%+[1].csv",
        *(f"{number}.csv" for number in range(500)),
    ]
    folder = write_files(tmp_path / "in 100%", {name: name for name in names})
    (tmp_path / "in 100%" / "nested").mkdir()
    individually_listed = [
        list_files(spark, f"{folder}/{name}")[0] for name in names[:4]
    ]
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: calls.append(args[0]) or original_send(*args, **kwargs),
    )
    files = list_files(spark, folder)
    assert sum(call.startswith("c\n") for call in calls) < 100
    assert sorted(file.name for file in files) == sorted(names) and set(
        individually_listed
    ) < set(files)


def test_small_files_are_coalesced_into_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    n_files = 50 * spark.sparkContext.defaultParallelism
    folder = write_files(
        tmp_path / "in", {f"{number}.csv": "a,b\n1,2\n" for number in range(n_files)}
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group := uuid4().hex)
    shapes = (
        compute_file_shapes(spark, list_files(spark, folder))
        .select("n_rows", "n_cols")
        .collect()
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert shapes == [(1, 2)] * n_files
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < n_files / 10
    )
