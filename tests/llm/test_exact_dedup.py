"""Tests for streaming exact deduplication: SQL parity, restart recovery and hash collisions."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, unhex

from tallytrace.distributed import filesystem
from tallytrace.llm import jobs
from tallytrace.llm.definitions import EXACT_DUPLICATES_SQL
from tallytrace.llm.exact_dedup import ExactDeduplicator
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_arrow_table,
    make_document_rows,
    run_duckdb_query,
    write_documents,
)


def assert_duplicate_groups(result, rows):
    groups = defaultdict(list)
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter(
        (member_id, ids[0], len(ids), rank == 0)
        for ids in groups.values()
        for rank, member_id in enumerate(ids)
    )
    assert Counter(row[:4] for row in result.collect()) == expected


def test_duplicate_groups_match_sql_definition(spark, small_data):
    assert_same_rows(
        jobs.exact_duplicates(spark, small_data),
        run_duckdb_query(EXACT_DUPLICATES_SQL, small_data),
    )


def test_new_files_merge_into_existing_groups_after_failed_batch(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    data_dir = write_documents(tmp_path / "with space", EDGE_CASE_ROWS)
    new_rows = make_document_rows([" one\ttwo\n\nthree\r", "", "new"])
    assert_duplicate_groups(
        jobs.exact_duplicates(spark, data_dir, str(tmp_path)), EDGE_CASE_ROWS
    )
    write_documents(tmp_path / "with space", new_rows)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "mark_done", fail_commit)
        jobs.exact_duplicates(spark, data_dir, str(tmp_path))
    for _ in range(2):
        assert_duplicate_groups(
            jobs.exact_duplicates(spark, data_dir, str(tmp_path)),
            EDGE_CASE_ROWS + new_rows,
        )
    assert (
        "RocksDB"
        in (tmp_path / "exact_duplicates" / "state" / "offsets" / "0").read_text()
    )


def test_hash_collisions_do_not_merge_different_texts(spark, tmp_path, tiny_pieces):
    batches = [
        make_document_rows(["ab", "cd", "ab", "xyz"], first_id=10),
        make_document_rows(["cd", "ef", "ab", "x  z", "x z"]),
    ]
    for rows in batches:
        write_documents(tmp_path, rows)
    source_path = str(tmp_path / "documents.parquet")
    deduplicator = ExactDeduplicator(
        spark, source_path, str(tmp_path), lambda text: unhex(F.hex(length(text)))
    )
    deduplicator.catch_up(files_per_batch=1)
    assert_duplicate_groups(deduplicator.groups(), batches[0] + batches[1])


def test_hash_match_on_deleted_source_row_raises(spark, tmp_path):
    data_dir = write_documents(tmp_path, make_document_rows(["other", "same"]))
    jobs.exact_duplicates(spark, data_dir, str(tmp_path))
    pq.write_table(
        to_arrow_table(make_document_rows(["other"])),
        tmp_path / "documents.parquet" / "0.parquet",
    )
    write_documents(tmp_path, make_document_rows(["same"], first_id=5))
    with pytest.raises(StreamingQueryException, match="changed or removed"):
        jobs.exact_duplicates(spark, data_dir, str(tmp_path))


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert jobs.exact_duplicates(spark, write_documents(tmp_path, [])).collect() == []
