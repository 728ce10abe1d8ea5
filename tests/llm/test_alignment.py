"""Tests for token alignment against a byte-level reference that runs both tokenizer libraries on whole texts."""

from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallytrace.llm import jobs
from tallytrace.llm.alignment import TokenAligner
from tallytrace.llm.documents import resolve_tokenizer_path
from tallytrace.llm.kernels.token_spans import Alignment, TokenizerPair
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    read_document_rows,
    write_documents,
)

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "the",
    "a",
    "\n",
    "\r",
    "\t",
    ".",
    "'s",
    "12",
    "é",
    "世",
    "🙂",
    "\xa0",
    "\x00",
    "　",
    "▁",
]
FRAGMENTS += ["<s>", "<0x41>", "<unk>", "<|endoftext|>", "�", "﻿", " " * 17]


def tokenizer_files():
    return resolve_tokenizer_path(jobs.TOKENIZER), resolve_tokenizer_path(
        jobs.PIECE_MODEL
    )


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(str(tokenizer_files()[0]))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=str(tokenizer_files()[1]))


@cache
def tokenizer_pair():
    return TokenizerPair(*(file.read_bytes() for file in tokenizer_files()))


@cache
def aligned_plainly(text):
    """Compute the reference alignment fields and links by mapping each byte to the token that contains it."""
    tokenizer_a, tokenizer_b = libraries()
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(zip(printable, printable)) | dict(
        enumerate(sorted(set(range(256)) - set(printable)), 256)
    )

    def decode_piece(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    ids_a, ids_b = tokenizer_a.encode(
        f" {text or ''}", add_special_tokens=False
    ).ids, tokenizer_b.encode(text or "")
    token_bytes = [
        bytes(byte_decoder[ord(char)] for char in tokenizer_a.id_to_token(n))
        for n in ids_a
    ], list(map(decode_piece, ids_b))
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        ids_a, ids_b, token_bytes = [], [], ([], [])
    byte_to_tokens = list(
        zip(
            *(
                [index for index, token in enumerate(tokens) for _ in token]
                for tokens in token_bytes
            )
        )
    )
    spans = [
        (pair, list(offsets))
        for pair, offsets in groupby(
            range(len(byte_to_tokens)), byte_to_tokens.__getitem__
        )
    ]
    group_ends = [
        (i, j)
        for (i, j), (k, m) in pairwise([*byte_to_tokens, (-1, -1)])
        if i != k and j != m
    ]
    groups = [
        (ids_a[i + 1 : k + 1], ids_b[j + 1 : m + 1])
        for (i, j), (k, m) in pairwise([(-1, -1), *group_ends])
    ]
    fields = {
        "n_a": len(ids_a),
        "n_b": len(ids_b),
        "n_groups": len(groups),
        "ids_a": ids_a,
        "ids_b": ids_b,
        "overlaps": [
            {"a": i, "b": j, "start": offsets[0], "end": offsets[-1] + 1}
            for (i, j), offsets in spans
        ],
        "groups": ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        ),
    }
    return fields, [(ids_a[i], ids_b[j]) for i, j in group_ends]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_word_level_alignment_matches_whole_text_reference(texts):
    column = pa.array([text.encode() for text in texts], pa.binary())
    alignment = Alignment(tokenizer_pair(), column, tokenizer_pair().encode(column))
    expected = [aligned_plainly(text)[0] for text in texts]
    assert (
        pa.table({name: getattr(alignment, name)() for name in expected[0]}).to_pylist()
        == expected
    )


def test_align_preserves_columns_and_adds_all_fields_for_edge_cases(spark, tiny_pieces):
    documents = create_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "1 AS found", "2 AS groups"
    )
    rows = TokenAligner(*tokenizer_files()).align(documents).toArrow().to_pylist()
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            row.items()
            >= (
                aligned_plainly(row["text"])[0]
                | {"found": 1, "row": "extra", "a.b": "extra"}
            ).items()
        )


def test_links_are_counted_over_the_whole_corpus(spark, small_data, tmp_path):
    rows = (
        read_document_rows(small_data)
        + EDGE_CASE_ROWS
        + make_document_rows(["not ▁ spelled", "ends in a space "], first_id=5000)
    )
    counts = Counter(link for _, text, _ in rows for link in aligned_plainly(text)[1])
    max_counts = defaultdict(int)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)

    expected = Counter()
    for doc_id, text, _ in rows:
        fields, links = aligned_plainly(text)
        support = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        digest = sha256(fields["groups"].encode()).hexdigest() if links else ""
        expected[
            doc_id,
            fields["n_a"],
            fields["n_b"],
            fields["n_groups"],
            len(links),
            *support,
            digest,
        ] += 1
    assert (
        Counter(jobs.token_alignments(spark, write_documents(tmp_path, rows)).collect())
        == expected
    )


def test_unseen_token_pairs_contribute_no_support(spark):
    aligner = TokenAligner(*tokenizer_files())
    reference_df, new_df = (
        aligner.align(create_documents_df(spark, make_document_rows([text])), ["links"])
        for text in ("the the", "the end")
    )
    row = aligner.with_support(new_df, aligner.link_counts(reference_df)).first()
    assert (row.n_links, row.n_best, row.count_sum) == (2, 1, 2)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_tokens_returns_zero_counts(spark, tmp_path, texts):
    actual = jobs.token_alignments(
        spark, write_documents(tmp_path, make_document_rows(texts))
    ).collect()
    assert sorted(actual) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))
    ]
