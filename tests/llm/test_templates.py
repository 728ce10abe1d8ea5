"""Test that prefix filtering of templated lines misses no similar pair and keeps the comparison count linear."""

import random
from itertools import combinations
from string import ascii_letters

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallytrace.llm import line_dedup
from tallytrace.llm.kernels.prefixes import COUNTERS, prefix_entries
from tests.llm.corpus import (
    create_documents_df,
    brute_force_components,
    make_document_rows,
    generate_text,
)
from tests.llm.test_near_duplicates import apply_random_edits, jaccard

RANDOM_COUNTS = np.random.default_rng(0).integers(3, size=COUNTERS)


def generate_templated_lines(n_lines, suffix_lengths):
    """Append random suffixes to a 200-character template. 30-character suffixes give a Jaccard similarity near 0.76."""
    rng = random.Random(n_lines)
    template = generate_text(1, 60)[:200]
    return [
        template + "".join(rng.choices(ascii_letters, k=rng.choice(suffix_lengths)))
        for _ in range(n_lines)
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(st.text("abcdé世", min_size=1), min_size=2, max_size=12),
    st.sampled_from([0.5, 0.6, 0.8, 1.0]),
)
def test_similar_lines_share_a_shingle_in_at_least_one_leading_prefix(lines, threshold):
    batch = pa.record_batch(
        {"line_id": range(len(lines)), "line": [line.encode() for line in lines]}
    )
    prefixes = [{} for _ in lines]
    for entry in next(prefix_entries([batch], RANDOM_COUNTS, 1, threshold)).to_pylist():
        prefixes[entry["line_id"]][entry["shingle"]] = entry["leads"]
    for (left_shingles, left_prefix), (right_shingles, right_prefix) in combinations(
        zip(map(set, lines), prefixes), 2
    ):
        if (
            len(left_shingles & right_shingles) / len(left_shingles | right_shingles)
            >= threshold
        ):
            assert any(
                left_prefix[shingle] or right_prefix[shingle]
                for shingle in left_prefix.keys() & right_prefix.keys()
            )


def test_templated_line_dedup_matches_brute_force_components(spark, tiny_pieces):
    lines = generate_templated_lines(120, [18, 25, 30, 40, 50])
    lines += [apply_random_edits(line, seed, 2) for seed, line in enumerate(lines[:40])]
    groups = brute_force_components(
        range(len(lines)), lambda left, right: jaccard(lines[left], lines[right]) >= 0.8
    )
    result = line_dedup.remove_similar_lines(
        create_documents_df(spark, make_document_rows(lines))
    ).collect()
    assert {row.doc_id for row in result if row.text} == {
        min(group) for group in groups.values()
    }


def test_verified_row_count_scales_linearly_with_templated_lines(spark, monkeypatch):
    verified_counts = []
    original_verified_links = line_dedup._verified_links

    def verified_links_spy(tiles, *args):
        verified_counts[-1] += tiles.count()
        return original_verified_links(tiles, *args)

    monkeypatch.setattr(line_dedup, "_verified_links", verified_links_spy)
    for n_lines in (3000, 6000):
        verified_counts.append(0)
        result_df = line_dedup.remove_similar_lines(
            create_documents_df(
                spark, make_document_rows(generate_templated_lines(n_lines, [30]))
            )
        )
        assert result_df.where("n_removed_lines > 0").count() < n_lines / 100
    print(f"Verified rows: {verified_counts}")
    assert verified_counts[1] < 2.3 * verified_counts[0]


def test_prefixes_include_only_potentially_shared_shingles(spark, monkeypatch):
    entry_counts = []
    original_per_group = line_dedup._per_group

    def per_group_spy(df, key, **aggregations):
        if key == "shingle":
            entry_counts.append(df.count())
        return original_per_group(df, key, **aggregations)

    monkeypatch.setattr(line_dedup, "_per_group", per_group_spy)
    lines = generate_templated_lines(200, [60])
    rows = [
        (bytes([n]), 1.0, bytes([n]), line.encode())
        for n, line in enumerate([*lines, lines[0] + "!"])
    ]
    lines_df = spark.createDataFrame(
        rows, "line_id binary, weight double, component binary, line binary"
    )
    texts_df = lines_df.select("line_id", "line")
    prefix_groups_df = line_dedup._build_prefix_groups(
        lines_df.drop("line"), texts_df, line_dedup.LineSimilarity()
    )
    assert {row.line_id[0] for row in prefix_groups_df.collect()} == {0, 200}
    assert entry_counts[0] < 5 * len(lines)
