"""Test BM25 search against a brute-force reference that scores every document for every query."""

import random
import re
import shutil
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallytrace.distributed import filesystem
from tallytrace.llm import jobs
from tallytrace.llm.definitions import RANKED_DOCUMENTS_SQL
from tallytrace.llm.kernels.postings import Bm25, PostingList, accumulate_scores
from tallytrace.llm.lexical_search import IndexFolder, InvertedIndex
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_document_rows,
    generate_text,
    run_duckdb_query,
    read_document_rows,
    write_documents,
)


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_search(rows, items, limit, k1=8, b=75):
    documents = [
        (doc_id, terms) for doc_id, text, _ in rows if (terms := count_terms(text))
    ]
    n_docs = len(documents)
    total_length = sum(terms.total() for _, terms in documents)
    doc_freqs = Counter(term for _, terms in documents for term in terms)
    queries = defaultdict(Counter)
    for item_id, text in set(items):
        queries[item_id] += count_terms(text)

    def score(query, terms):
        length_norm = k1 * (100 - b + b * terms.total() * n_docs // total_length)
        idf = {
            term: floor(1000 * log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            for term in query.keys() & terms
        }
        return sum(
            query[t] * idf[t] * (10**9 * terms[t] // (1000 * terms[t] + length_norm))
            for t in idf
        )

    for item_id, query in queries.items():
        ranked = sorted(
            (-score(query, terms), doc_id is None, doc_id or 0)
            for doc_id, terms in documents
        )[:limit]
        for rank, (negated_score, is_null, doc_id) in enumerate(ranked, 1):
            if negated_score:
                yield item_id, rank, None if is_null else doc_id, -negated_score


def create_items_df(spark, items):
    conflicting_columns = dict.fromkeys(
        ("query", "item", "rank", "term", "doc_id"), lit("extra")
    )
    return spark.createDataFrame(items, "item_id long, text string").withColumns(
        conflicting_columns
    )


def to_posting_list(impacts):
    doc_ids, values = map(np.array, zip(*sorted(impacts.items())))
    return PostingList(doc_ids, values, values.max())


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 9),
            st.dictionaries(st.integers(0, 11), st.integers(0, 3), min_size=1),
        )
    ),
    st.integers(1, 4),
)
def test_candidates_have_exact_scores_and_include_top_k_with_ties(terms, limit):
    totals = np.array(
        [
            sum(weight * impacts.get(doc_id, 0) for weight, impacts in terms)
            for doc_id in range(12)
        ]
    )
    candidates, scores = accumulate_scores(
        [(weight, to_posting_list(impacts)) for weight, impacts in terms], 12, limit
    )
    assert scores.tolist() == totals[candidates].tolist() and all(scores > 0)
    assert set(np.flatnonzero(totals >= max(np.sort(totals)[-limit], 1))) <= set(
        candidates
    )


def test_frequent_terms_add_no_accumulators_when_rare_terms_dominate():
    rare = to_posting_list({3: 9, 500: 8, 700: 1})
    frequent = to_posting_list(dict.fromkeys(range(1000), 2))
    candidates, scores = accumulate_scores(
        [(10, rare), (1, frequent), (1, frequent)], 1000, 2
    )
    assert (candidates.tolist(), scores.tolist()) == ([3, 500], [94, 84])


def test_length_normalization_does_not_overflow_on_large_corpus():
    assert Bm25().dampers(np.uint32([10**9]), 10**11, 10**14).tolist() == [
        8 * (25 + 75 * 10**6)
    ]


def test_rankings_match_sql_definition(spark, small_data, tmp_path):
    unique_id_rows = [row for row in EDGE_CASE_ROWS if row[0] and 0 < row[0] < 2000]
    data_dir = write_documents(
        tmp_path, read_document_rows(small_data) + unique_id_rows
    )
    shutil.copyfile(f"{small_data}/benchmark.parquet", tmp_path / "benchmark.parquet")
    assert_same_rows(
        jobs.ranked_documents(spark, data_dir),
        run_duckdb_query(RANKED_DOCUMENTS_SQL, data_dir),
    )


def test_edge_cases_and_ties_match_reference_across_segments_and_blocks(
    spark, tiny_pieces
):
    rng = random.Random(1)
    texts = [
        rng.choice([f"hot {generate_text(seed, 40)}", "Hot, copy! copy"])
        for seed in range(300)
    ]
    rows = (
        make_document_rows(texts)[::-1]
        + EDGE_CASE_ROWS
        + [(None, "hot copy copy", None), (-9, "hot copy copy", None)] * 2
    )
    items = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "COPY",
                "hot",
                "unknown",
                "ÜNÏ ΑΒΓ",
                generate_text(-4, 9),
                generate_text(-1, 9),
            ]
        )
    ]
    items += [
        (None, generate_text(3, 20)),
        (50, "two two"),
        (50, "two two"),
        (50, "again"),
    ]
    index = InvertedIndex.build(create_documents_df(spark, rows))
    assert Counter(index.search(create_items_df(spark, items)).collect()) == Counter(
        reference_bm25_search(rows, items, 10)
    )
    actual = index.search(
        create_items_df(spark, items), 1, Bm25(k1_tenths=12, b_percent=100)
    ).collect()
    assert Counter(actual) == Counter(
        reference_bm25_search(rows, items, 1, k1=12, b=100)
    )


def test_incrementally_built_index_matches_reference(spark, tiny_pieces, tmp_path):
    first_rows = (
        make_document_rows([f"hot {generate_text(seed, 30)}" for seed in range(40)])
        + EDGE_CASE_ROWS
    )
    second_rows = make_document_rows(
        [f"copy {generate_text(seed, 20)}" for seed in range(20, 70)], first_id=30
    )
    items = [
        *enumerate(
            ["hot", "copy again", generate_text(25, 10), generate_text(60, 10), None]
        )
    ]
    folder = IndexFolder(spark, str(tmp_path / "index"))
    items_df = create_items_df(spark, items)
    for name, rows in {
        "2026-01": first_rows,
        "2026-02": second_rows,
        "empty": [],
    }.items():
        assert folder.add(name, create_documents_df(spark, rows))
    assert not folder.add("2026-02", create_documents_df(spark, first_rows))

    assert Counter(folder.open().search(items_df).collect()) == Counter(
        reference_bm25_search(first_rows + second_rows, items, 10)
    )
    assert Counter(folder.open("2026-02").search(items_df).collect()) == Counter(
        reference_bm25_search(second_rows, items, 10)
    )


def test_interrupted_index_part_is_ignored_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    folder = IndexFolder(spark, str(tmp_path))
    documents_df = create_documents_df(spark, make_document_rows(["one word"]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "mark_done", raise_interrupted)
        folder.add("crawl", documents_df)
    with pytest.raises(FileNotFoundError, match="No part"):
        folder.open()

    assert folder.add("crawl", documents_df)
    assert folder.open().postings.where(col("term") == lit(b"word")).count() == 1
    with pytest.raises(FileNotFoundError, match="other"):
        folder.open("crawl", "other")
    with pytest.raises(ValueError, match="name"):
        folder.add("../outside", documents_df)


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "a")]), ([None, "", "?"], [(1, "a")]), (["a", "b"], [])],
)
def test_empty_index_or_query_set_returns_no_rows(spark, texts, items):
    assert (
        InvertedIndex.build(create_documents_df(spark, make_document_rows(texts)))
        .search(create_items_df(spark, items))
        .collect()
        == []
    )
