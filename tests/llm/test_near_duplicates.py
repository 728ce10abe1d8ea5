"""Test SimHash clustering, fuzzy line deduplication and union-find against brute-force pairwise comparison."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tallytrace.llm import jobs
from tallytrace.llm.components import connected_components
from tallytrace.llm.kernels.minhash import MinHashBands
from tallytrace.llm.line_dedup import remove_similar_lines
from tallytrace.llm.simhash import drop_near_duplicates, link_similar_fingerprints
from tallytrace.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    brute_force_components,
    make_document_rows,
    generate_text,
    read_document_rows,
    words_of,
    write_documents,
)


@cache
def fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def within_hamming_distance(max_distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


@cache
def shingles_of(line):
    return {line[start : start + 7] for start in range(max(len(line) - 6, 1))}


def jaccard(left, right):
    overlap = len(shingles_of(left) & shingles_of(right))
    return overlap / (len(shingles_of(left)) + len(shingles_of(right)) - overlap)


def apply_random_edits(line, seed, n_edits):
    rng, characters = random.Random(seed), list(line)
    for position in rng.sample(range(len(line)), n_edits):
        characters[position] = rng.choice("XYZ世")
    return "".join(characters)


def test_union_find_handles_long_paths_and_star_graphs(spark, tiny_pieces):
    path = random.Random(1).sample(range(500), 500)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (-1, -2),
        (-2, -1),
        (9000, 9000),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = connected_components(
            spark.createDataFrame(edges, "left long, right long").repartition(5)
        ).collect()
    expected = (
        dict.fromkeys(path, 0)
        | dict.fromkeys([*range(1000, 1300), 2000], 1000)
        | {-1: -2, -2: -2}
    )
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize("distance", [3, 4])
def test_hamming_ball_components_match_brute_force(spark, tiny_pieces, distance):
    rng = random.Random(distance)
    centres = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(40)),
        *[rng.getrandbits(64)] * 25,
    ]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(6 * len(centres))
    ]
    fingerprints = np.unique(
        np.array(
            [c ^ mask for c, mask in zip(centres * 6, flip_masks)], np.uint64
        ).view(np.int64)
    )

    edges = set(
        link_similar_fingerprints(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})), distance
        ).collect()
    )
    actual = brute_force_components(
        fingerprints.tolist(),
        lambda left, right: (left, right) in edges or (right, left) in edges,
    )
    assert actual == brute_force_components(
        fingerprints.tolist(), within_hamming_distance(distance)
    )


def test_near_duplicates_match_brute_force(spark, small_data, tmp_path):
    rows = read_document_rows(small_data) + EDGE_CASE_ROWS
    groups = brute_force_components(
        (fingerprint(text) for _, text, _ in rows), within_hamming_distance(4)
    )
    expected = Counter()
    for doc_id, text, _ in rows:
        member_ids = [
            other_id
            for other_id, other_text, _ in rows
            if fingerprint(other_text) in groups[fingerprint(text)]
        ]
        expected[
            doc_id,
            f"{fingerprint(text):016x}",
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        ] += 1
    assert (
        Counter(jobs.near_duplicates(spark, write_documents(tmp_path, rows)).collect())
        == expected
    )
    assert any(len(group) > 1 for group in groups.values())


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark, tiny_pieces):
    rows = (
        make_document_rows(
            apply_random_edits(generate_text(seed % 3, 2000), seed, 1)
            for seed in range(30)
        )
        + EDGE_CASE_ROWS
    )
    groups = brute_force_components(
        (fingerprint(text) for _, text, _ in rows), within_hamming_distance(4)
    )
    rows_by_id_desc = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
    )
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = {groups[fingerprint(row[1])]: row for row in rows_by_id_desc}
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(
        expected.values()
    )


@pytest.mark.parametrize("words", [10, 40, 300])
def test_lsh_bands_have_high_recall_at_similarity_threshold(words):
    lines = [generate_text(seed, words) for seed in range(1500)]
    pairs = [
        (line, apply_random_edits(line, seed, round(len(line) / 66)))
        for seed, line in enumerate(lines)
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*pair) < 0.84]
    left, right = (
        MinHashBands(7, 20, 6, 42).keys(pa.array(side).cast(pa.binary()))
        for side in zip(*pairs)
    )
    assert len(pairs) > 250 and (left == right).any(axis=1).mean() > 0.99
    assert not (left[1:] == right[:-1]).any()


def test_line_dedup_keeps_first_line_of_each_brute_force_component(spark, tiny_pieces):
    rng = random.Random(0)
    lines = [
        apply_random_edits(generate_text(seed % 5 // 3, 30), seed, rng.randrange(6))
        for seed in range(150)
    ]
    lines += [
        apply_random_edits(generate_text(seed % 40 + 2, 30), seed, rng.randrange(4))
        for seed in range(120)
    ]
    lines += ["", " \t", "tiny", "tiny.", "tiny"] * 6
    rng.shuffle(lines)
    documents = [lines[start : start + 5] for start in range(0, len(lines), 5)]

    groups = brute_force_components(
        filter(words_of, lines), lambda *pair: jaccard(*pair) >= 0.8
    )
    seen = set()
    expected = []
    for doc_id, doc_lines in enumerate(documents):
        retained_lines = []
        for line in doc_lines:
            if groups.get(line) not in seen - {None}:
                retained_lines.append(line)
            seen.add(groups.get(line))
        expected.append(
            (doc_id, "\n".join(retained_lines), len(doc_lines) - len(retained_lines))
        )
    result_df = remove_similar_lines(
        create_documents_df(spark, make_document_rows(map("\n".join, documents)))
    )
    assert (
        sorted(result_df.select("doc_id", "text", "n_removed_lines").collect())
        == expected
    )


def test_line_dedup_removes_only_previously_seen_lines_in_edge_cases(spark):
    deduplicated_text_by_row = {
        (5000, "one\n\nnew", None): "\nnew",
        (5001, "a" * 4000, None): "",
        (None, "one\nlast", None): "last",
    }
    documents_df = create_documents_df(
        spark, [*deduplicated_text_by_row, *EDGE_CASE_ROWS]
    )
    result_df = remove_similar_lines(documents_df)
    assert result_df.columns == [*documents_df.columns, "n_removed_lines"]
    expected = [(*row, 0) for row in EDGE_CASE_ROWS] + [
        (row[0], text, None, 1) for row, text in deduplicated_text_by_row.items()
    ]
    assert Counter(
        (*row[:3], row.n_removed_lines) for row in result_df.collect()
    ) == Counter(expected)


@pytest.mark.parametrize("job", [jobs.near_duplicates, jobs.deduplicated_lines])
def test_empty_table_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_documents(tmp_path, [])).collect() == []
