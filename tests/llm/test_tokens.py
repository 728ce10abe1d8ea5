"""Test token counts, byte-level BPE and token files against the tokenizer libraries run on unsplit texts."""

import heapq
import zlib
from base64 import b64decode
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallytrace.llm import jobs
from tallytrace.llm.byte_bpe import BytePairCodec
from tallytrace.llm.documents import resolve_tokenizer_path
from tallytrace.llm.kernels.huffman import Codebook, compute_code_lengths
from tallytrace.llm.kernels.merges import WORD_PATTERN, Vocabulary, build_merge_table
from tallytrace.llm.kernels.pieces import LibraryTokenizer, split_at_safe_boundaries
from tallytrace.llm.kernels.ragged import sizes_to_bounds
from tallytrace.llm.token_counts import count_tokens
from tallytrace.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
    read_document_rows,
    write_documents,
)

deterministic = settings(deadline=None, derandomize=True, database=None)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,!'sStaé1²世🙂",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
]
FRAGMENTS += [*"。，！あカ한〇ー"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=8,
)


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def unpack(buffers, dtype="<u4"):
    return [np.frombuffer(buffer, dtype).tolist() for buffer in buffers]


@cache
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(jobs.TOKENIZER)))


def library_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids


def make_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return LibraryTokenizer(
        ".json", resolve_tokenizer_path(jobs.TOKENIZER).read_bytes(), batch_bytes=16
    )


@pytest.fixture(scope="module")
def both_encoders():
    tokens = [
        b64decode(line.split()[0])
        for line in resolve_tokenizer_path(jobs.MERGE_RANKS).read_bytes().splitlines()
    ]
    return Vocabulary(tokens, *build_merge_table(tokens)), make_tiktoken_encoder(tokens)


def test_long_non_ascii_text_is_split_at_cjk_punctuation():
    text = "世界你好，これはテスト。안녕！？「引用」、" * 9000
    chunks, _ = split_at_safe_boundaries(to_binary_array([text]))
    assert max(map(len, chunks.to_pylist())) < 100
    encoder = LibraryTokenizer(
        ".json", resolve_tokenizer_path(jobs.TOKENIZER).read_bytes()
    )
    assert unpack(encoder.encode(to_binary_array([text])).to_pylist(), "<u2") == [
        library_ids(text)
    ]


@pytest.mark.parametrize("ignore_merges", [False, True])
def test_batched_word_encoding_matches_whole_text_encoding(ignore_merges):
    reference = Tokenizer.from_str(library().to_str())
    reference.model.ignore_merges = ignore_merges
    words = [
        "",
        "s",
        "Maß",
        "世界",
        "a1",
        "it's",
        "Àÿ",
        "x" * 40_000,
        *map("".join, product("thé", repeat=3)),
    ]
    prefixes, suffixes = ["", " ", "\n", "\n ", " \n", "\n\n"], [
        "",
        ".",
        "'",
        "'s",
        "&&#",
        "”.",
    ]
    texts = ["".join(parts) for parts in product(prefixes, words, suffixes)]
    texts.append("".join(text for text in texts if len(text) < 100))
    actual = (
        LibraryTokenizer(".json", reference.to_str().encode())
        .encode(to_binary_array(texts))
        .to_pylist()
    )
    assert unpack(actual, "<u2") == [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]


@deterministic
@given(texts=TEXTS)
def test_splitting_at_safe_boundaries_preserves_tokens(tokenizer, texts):
    expected = list(map(library_ids, texts))
    assert (
        unpack(tokenizer.encode(to_binary_array(texts)).to_pylist(), "<u2") == expected
    )
    assert tokenizer.count(to_binary_array(texts)).to_pylist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize(
    "name", [jobs.TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_library(spark, name):
    path = resolve_tokenizer_path(name)
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS]
    if name.endswith(".model"):
        encodings = SentencePieceProcessor(model_file=str(path)).encode(texts)
    else:
        encodings = Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    expected = Counter(
        (row[0], len(text.encode()), len(tokens))
        for row, text, tokens in zip(EDGE_CASE_ROWS, texts, encodings)
    )
    counts_df = count_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS), path, batch_bytes=20_000
    )
    assert (
        Counter(counts_df.select("doc_id", "n_bytes", "n_tokens").collect()) == expected
    )


def test_token_limit_is_inclusive(spark, tmp_path):
    lengths_df = jobs.token_lengths(
        spark, write_documents(tmp_path, make_document_rows([" a" * 512, " a" * 513]))
    )
    assert sorted(lengths_df.collect()) == [(0, 1024, 512, False), (1, 1026, 513, True)]


@deterministic
@given(texts=TEXTS)
def test_bpe_token_ids_match_tiktoken(both_encoders, texts):
    vocabulary, tiktoken_encode = both_encoders
    ids = vocabulary.encode(to_binary_array(texts))
    assert unpack(ids.to_pylist()) == list(map(tiktoken_encode, texts))
    assert vocabulary.decode(ids) == to_binary_array(texts)


def test_tokenization_of_recent_unicode_characters_matches_libraries(
    both_encoders, tokenizer
):
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)}"
        for code_point in (*range(0x500, 0xD00), *range(0x10900, 0x10F00))
    ]
    assert unpack(both_encoders[0].encode(to_binary_array(texts)).to_pylist()) == list(
        map(both_encoders[1], texts)
    )
    assert unpack(tokenizer.encode(to_binary_array(texts)).to_pylist(), "<u2") == list(
        map(library_ids, texts)
    )


@settings(deterministic, max_examples=400)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), min_size=4, unique=True),
    st.text("ab ", min_size=20),
)
def test_merge_order_matches_tiktoken_when_token_ranks_before_its_parts(
    merged_tokens, text
):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    texts = [text, text.replace(" ", "") * 3]
    ids = Vocabulary(tokens, *build_merge_table(tokens)).encode(to_binary_array(texts))
    assert unpack(ids.to_pylist()) == list(map(make_tiktoken_encoder(tokens), texts))


def test_digests_match_sha256_of_token_ids_and_text(
    spark, both_encoders, small_data, tmp_path
):
    rows = read_document_rows(small_data) + EDGE_CASE_ROWS
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = np.array(both_encoders[1](text or ""), "<u4")
        expected[
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        ] += 1
    assert (
        Counter(
            jobs.byte_pair_digests(spark, write_documents(tmp_path, rows)).collect()
        )
        == expected
    )


def test_byte_pair_codec_round_trips(spark):
    codec = BytePairCodec(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    rows = (
        create_documents_df(spark, EDGE_CASE_ROWS)
        .select("text", codec.decode(codec.encode("text")))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        decoded_bytes.decode() == (text or "") for text, decoded_bytes in rows
    )


@deterministic
@given(st.lists(st.integers(1, 2**20), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    feasible_lengths = (
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2.0**-n for n in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and (2.0**-lengths).sum() == 1
    assert lengths @ counts == (np.array(list(feasible_lengths)) @ counts).min()


@deterministic
@given(st.lists(st.integers(0, 700), min_size=1, max_size=6), st.integers(0, 9))
def test_huffman_encoded_documents_decode_from_checkpoints(sizes, seed):
    ids = np.random.default_rng(seed).zipf(1.3, sum(sizes) + 1) % 70_000
    offsets = sizes_to_bounds([*sizes, 1])
    symbols, counts = np.unique(ids, return_counts=True)
    lengths = compute_code_lengths(counts, 20)
    codebook = Codebook(symbols, lengths)
    payload, _, checkpoints = codebook.encode(ids, offsets)
    assert codebook.decode(payload, checkpoints, offsets).tolist() == ids.tolist()

    heap, plain_huffman_bits = sorted(counts), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged_count := heapq.heappop(heap) + heapq.heappop(heap))
        plain_huffman_bits += merged_count
    assert lengths @ counts == (plain_huffman_bits or len(ids))


def test_too_many_symbols_for_max_code_length_raises():
    with pytest.raises(ValueError, match="can't be coded"):
        compute_code_lengths(np.ones(9, np.int64), 3)


def test_token_files_contain_every_document_in_order(spark, tmp_path, tiny_pieces):
    rows = (
        EDGE_CASE_ROWS
        + make_document_rows(generate_text(seed, seed * 3) for seed in range(60))[::-1]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index = (
            jobs.token_file_index(spark, write_documents(tmp_path, rows), str(tmp_path))
            .orderBy("start")
            .collect()
        )

    token_streams = [
        (doc_id, np.array([*library_ids(text), 2], "<u4")) for doc_id, text, _ in rows
    ]
    expected = Counter(
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in token_streams
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in index) == expected
    )
    assert [row.start for row in index] == list(
        accumulate((row.n_tokens for row in index[:-1]), initial=0)
    )

    files = sorted((tmp_path / "tokens" / "blocks").glob("*.parquet"))
    blocks = [block for path in files for block in pq.read_table(path).to_pylist()]
    sorted_doc_ids = [*sorted(row[0] for row in rows if row[0] is not None), None, None]
    assert (
        [doc_id for block in blocks for doc_id in block["doc_ids"]]
        == [row.doc_id for row in index]
        == sorted_doc_ids
    )
    assert len(blocks) > len(files) > 1
    assert sum(len(block["payload"]) for block in blocks) < sum(
        row.n_tokens for row in index
    )


@pytest.mark.parametrize(
    "job", [jobs.token_lengths, jobs.byte_pair_digests, jobs.token_file_index]
)
def test_empty_table_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_documents(tmp_path, [])).collect() == []


def test_single_null_text_encodes_to_one_eos_token(spark, tmp_path):
    index_df = jobs.token_file_index(
        spark, write_documents(tmp_path, make_document_rows([None]))
    )
    assert index_df.collect() == [(0, 0, 1, zlib.crc32(b"\2\0\0\0"))]
