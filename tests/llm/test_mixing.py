"""Test source mixing targets against hand-computed values, and sampling thresholds against document sizes."""

from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import shiftrightunsigned

from tallytrace.functions.draws import random_sort_key
from tallytrace.llm import jobs
from tallytrace.llm.documents import document_key
from tallytrace.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    words_of,
    write_documents,
)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "\uffff", "🙂", None]
    weights_df = assign_cyclic_weights(
        create_documents_df(spark, [(0, "", source) for source in sources * 2]),
        (5, 2, 1),
    )
    assert dict(weights_df.collect()) == dict(zip(sources, (5, 2, 1, 5, 2, 1)))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, tmp_path
):
    """With a 15,000-word budget, ``a`` is capped at 400 and then ``b`` at 3,600; ``c`` and null split the rest 1:5."""
    doc_counts = {"a": 20, "b": 180, "c": 300, None: 500}
    rows = [
        row
        for source, count in doc_counts.items()
        for row in make_document_rows(["w " * 10] * count, source)
    ]
    mix = jobs.source_mix(spark, write_documents(tmp_path, rows)).collect()
    targets = {"a": 400, "b": 3600, "c": 11000 / 6, None: 55000 / 6}
    assert len(mix) == len(rows) and {
        row.source: row.target for row in mix
    } == pytest.approx(targets)
    assert all(
        row.size == 10
        and row.source_size == 10 * doc_counts[row.source]
        and row.taken <= 20
        for row in mix
    )
    assert {
        s: sum(row.taken for row in mix if row.source == s) for s in targets
    } == pytest.approx(targets, abs=5)


def test_budgets_are_met_within_half_a_document_and_samples_are_nested(
    spark, tiny_pieces
):
    rows = [
        (n, "w " * (n % 9), ("hot", "hot", "cold", "unlisted")[n % 4])
        for n in range(2000)
    ] + [(0, "", "blank")]
    weights_df = spark.createDataFrame(
        [("hot", 3.0), ("cold", 1.0), ("blank", 9.0)], "source string, weight double"
    )
    plan_rows = plan_mix(
        create_documents_df(spark, rows),
        weights_df,
        [0, 0.1, 0.1001, 0.9, 50],
        max_repeats=3,
    ).collect()

    sampled_words = defaultdict(int)
    for row in plan_rows:
        assert row.copies == sorted(row.copies) and row.copies[-1] == (
            3 if row.source in ("hot", "cold") else 0
        )
        for budget_index, (target, copies) in enumerate(zip(row.targets, row.copies)):
            sampled_words[row.source, budget_index, target] += copies * len(
                words_of(row.text)
            )
    assert all(
        abs(n_words - target) <= 4.5 for (*_, target), n_words in sampled_words.items()
    )
    total_words = sum(len(words_of(text)) for _, text, _ in rows)
    assert sum(
        target for _, budget_index, target in sampled_words if budget_index == 3
    ) == pytest.approx(0.9 * total_words)


def test_histogram_thresholds_match_sorting_by_hash(spark, tiny_pieces):
    documents_df = create_documents_df(
        spark,
        [(n, "w " * (1 + n % 9), ("hot", "hot", "cold")[n % 3]) for n in range(3000)],
    )
    plan_df = plan_mix(
        documents_df,
        assign_cyclic_weights(documents_df, (2, 3)),
        [0.3, 1.4],
        max_repeats=2,
    )
    rows = plan_df.orderBy(
        shiftrightunsigned(random_sort_key(42, "mix", document_key()), 4)
    ).collect()
    for source, budget_index in product(("hot", "cold"), (0, 1)):
        source_rows = [row for row in rows if row.source == source]
        sizes = [len(words_of(row.text)) for row in source_rows]
        epochs, remainder = divmod(
            round(source_rows[0].targets[budget_index]), sum(sizes)
        )
        expected = [
            epochs + (2 * (remainder - offset) >= size)
            for offset, size in zip([0, *accumulate(sizes)], sizes)
        ]
        assert [row.copies[budget_index] for row in source_rows] == expected


def test_mix_repeats_edge_case_rows_as_planned_regardless_of_partitioning(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    weights_df = assign_cyclic_weights(documents_df, (1,))
    plan_rows = plan_mix(documents_df, weights_df, [1.5], max_repeats=2).collect()
    assert Counter(row[:3] for row in plan_rows) == Counter(EDGE_CASE_ROWS)
    mix_df = mix_sources(documents_df.coalesce(1), weights_df, 1.5, max_repeats=2)
    assert mix_df.columns == documents_df.columns
    assert Counter(row[:3] for row in mix_df.collect()) == Counter(
        r[:3] for r in plan_rows for _ in range(r.copies[0])
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert jobs.source_mix(spark, write_documents(tmp_path, [])).collect() == []
