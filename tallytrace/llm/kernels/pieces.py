"""Tokenize texts by splitting them into pieces and encoding the pieces in batches balanced by byte size.

Byte-level BPE never merges across a *safe boundary*: a position where whitespace follows a non-whitespace
character, or sentence punctuation follows a letter. Splitting at these boundaries lets a long text span several
batches, and each batch encodes its distinct pieces only once.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain, pairwise
from operator import attrgetter
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tallytrace.llm.kernels.ragged import (
    to_binary_array,
    sizes_to_bounds,
    map_blocks,
    decode_texts,
    flatten_binary_array,
    concat_rows,
    row_sums,
)
from tallytrace.llm.kernels.words import is_space

BATCH_BYTES = 48 << 20
_CUT_BYTES = 1 << 18
_CALL_BYTES = 1 << 13
_RUNS_BYTES = 1 << 15
_WORDS_PER_RUN = 64

_SENTENCE_MARKS = b".,;:!?"
# CJK sentence punctuation, and the inclusive code point ranges of hiragana, katakana, Han and Hangul.
_WIDE_MARKS = "、。！，：；？"
_WIDE_LETTERS = ((0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))
# Non-ASCII code points with the Unicode White_Space property.
_WIDE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Bytes that map to themselves in byte-level vocabularies; the rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Bytes that never occur in valid UTF-8.
_UNUSED_BYTES = (0xC0, 0xC1, *range(0xF5, 0x100))
# Options that make a BPE model do more than apply its merges to a word.
_UNSUPPORTED_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def split_at_safe_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at every safe boundary, returning the pieces and their per-text bounds."""
    data, bounds = flatten_binary_array(texts)
    offset_chunks = []
    for start in range(0, len(data), _CUT_BYTES):
        lookback = min(start, 3)
        is_boundary = _find_safe_boundaries(
            data[start - lookback : start + _CUT_BYTES]
        )[lookback:]
        is_boundary[
            bounds[slice(*np.searchsorted(bounds, [start, start + len(is_boundary)]))]
            - start
        ] = True
        offset_chunks.append((np.flatnonzero(is_boundary) + start).astype(bounds.dtype))
    split_offsets = np.concatenate([*offset_chunks, bounds[-1:]])
    return to_binary_array(data, split_offsets), np.searchsorted(split_offsets, bounds)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    is_whitespace = is_space(data)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_mark = np.logical_or.reduce([data == byte for byte in _SENTENCE_MARKS])
    is_boundary = np.append(
        False,
        (is_whitespace[1:] & ~is_whitespace[:-1]) | (is_mark[1:] & is_letter[:-1]),
    )
    lead_offsets = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE1) <= 2))
    for space_bytes in (
        chr(code_point).encode() for code_point in _WIDE_SPACES if len(lead_offsets)
    ):
        matches = lead_offsets[lead_offsets + len(space_bytes) < len(data)]
        for offset, byte in enumerate(space_bytes):
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + len(space_bytes)] = False
    is_boundary[_find_wide_marks_after_letters(data)] = True
    return is_boundary


def _find_wide_marks_after_letters(data: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero((data[3:-2] == 0xE3) | (data[3:-2] == 0xEF))
    starts = starts[data[starts] >> 4 == 0xE]
    payloads = data[starts[:, None] + np.arange(6)].reshape(-1, 2, 3) & [
        0x0F,
        0x3F,
        0x3F,
    ]
    letters, marks = (payloads << [12, 6, 0]).sum(axis=2).T
    is_letter = np.logical_or.reduce(
        [(first <= letters) & (letters <= last) for first, last in _WIDE_LETTERS]
    )
    return starts[is_letter & np.isin(marks, list(map(ord, _WIDE_MARKS)))] + 3


def map_distinct_values(
    function: Callable[[pa.Array], pa.Array], values: pa.Array, limit: int = BATCH_BYTES
) -> pa.Array:
    """Map ``function`` over ``values``, computing each distinct value once per batch of about ``limit`` bytes."""

    def map_batch(batch: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(batch)
        return function(encoded.dictionary).take(encoded.indices)

    return map_blocks(map_batch, values, limit)


def partition_word_pieces(pieces: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the single alphabetic words, the remaining pieces, and each piece's index in their concatenation."""
    is_word = _is_word(pieces)
    return (
        pieces.filter(is_word),
        pieces.filter(~is_word),
        _get_partitioned_positions(is_word),
    )


def _is_word(pieces: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(pieces.view(pa.string()), r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )


def _get_partitioned_positions(mask: np.ndarray) -> np.ndarray:
    """Return each row's index after a stable partition that puts the rows selected by ``mask`` first."""
    return np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1


def _split_prefix_body_suffix(pieces: pa.Array) -> pa.Array:
    """Split each piece into three possibly empty rows: leading newline, body and trailing punctuation."""
    data, bounds = flatten_binary_array(pieces)
    starts = bounds[:-1]
    trimmed_lengths = pc.binary_length(
        pc.ascii_rtrim(pieces.view(pa.string()), punctuation)
    ).to_numpy()
    split_offsets = np.stack(
        [starts, starts + (data[starts] == ord("\n")), starts + trimmed_lengths], axis=1
    )
    return to_binary_array(data, np.append(split_offsets, bounds[-1]))


class LibraryTokenizer:
    """Wrapper for a ``tokenizers`` or ``sentencepiece`` model that never adds special tokens, truncates or pads.

    Only plain byte-level models are known to have safe boundaries, so other models encode texts without splitting.
    """

    def __init__(self, suffix: str, model: bytes, batch_bytes: int = BATCH_BYTES):
        self._batch_bytes = batch_bytes
        if suffix == ".model":
            self._library = SentencePieceProcessor(model_proto=model)
            vocab_size = self._library.vocab_size()
            self._byte_level = False
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = Tokenizer.from_buffer(model)
            self._library.no_truncation()
            self._library.no_padding()
            vocab_size = self._library.get_vocab_size()
            self._byte_level = _is_byte_level(self._library)
        self.id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pieces, bounds = (
            split_at_safe_boundaries(texts)
            if self._byte_level
            else (texts, np.arange(len(texts) + 1))
        )
        lengths = map_distinct_values(
            lambda batch: map_blocks(self._lengths, batch, _CALL_BYTES),
            pieces,
            self._batch_bytes,
        )
        return pa.array(row_sums(lengths.to_numpy(), bounds))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, packed as ``id_type``."""
        if not self._byte_level:
            return map_blocks(self._ids, texts, _CALL_BYTES)
        pieces, bounds = split_at_safe_boundaries(texts)
        return concat_rows(
            map_distinct_values(self._piece_ids, pieces, self._batch_bytes), bounds
        )

    def _encode_batch(self, texts: pa.Array) -> list:
        if isinstance(self._library, Tokenizer):
            return self._library.encode_batch_fast(
                decode_texts(texts), add_special_tokens=False
            )
        return self._library.encode(decode_texts(texts), num_threads=1)

    def _lengths(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(len, self._encode_batch(texts)), pa.int32())

    def _ids(self, texts: pa.Array) -> pa.Array:
        ids = [
            getattr(encoding, "ids", encoding) for encoding in self._encode_batch(texts)
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), self.id_type),
            sizes_to_bounds(list(map(len, ids))),
        )

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, skipping the pre-tokenizer when the body is a word, as it would yield the same three parts."""
        if not (model := self._word_model):
            return map_blocks(self._ids, pieces, _CALL_BYTES)
        parts = _split_prefix_body_suffix(pieces)
        is_word = _is_word(parts[1::3])
        ids = map_distinct_values(model.encode, parts.filter(np.repeat(is_word, 3)))
        fallback_ids = map_blocks(self._ids, pieces.filter(~is_word), _CALL_BYTES)
        return pa.concat_arrays(
            [concat_rows(ids, np.arange(0, len(ids) + 1, 3)), fallback_ids]
        ).take(_get_partitioned_positions(is_word))

    @cached_property
    def _word_model(self) -> "_WordModel | None":
        """The single-word fast path, available for plain BPE models with an unused byte that no merge involves."""
        model = self._library.model
        if not isinstance(model, BPE) or any(
            getattr(model, option) for option in _UNSUPPORTED_BPE_OPTIONS
        ):
            return None
        vocab_chars = "".join(self._library.get_vocab())
        for byte in _UNUSED_BYTES:
            if (
                vocab_chars.count(chr(byte)) == 1
                and model.token_to_id(chr(byte)) is not None
            ):
                return _WordModel(model, byte, self.id_type)
        return None


class _WordModel:
    """Encodes many words in one call to the underlying BPE model by appending a ``separator`` byte to each.

    No merge involves the separator, so each word gets the same token IDs as it would if encoded on its own.
    """

    def __init__(self, model: BPE, separator: int, id_type: np.dtype):
        self._library = Tokenizer(model)
        self._id_type = id_type
        self._fence = separator
        self._fence_id = model.token_to_id(chr(separator))
        is_printable = np.isin(np.arange(256), _PRINTABLE_BYTES)
        self._alphabet = np.where(
            is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
        ).astype("<u2")

    def encode(self, words: pa.Array) -> pa.Array:
        return map_blocks(self._encode_block, words, _RUNS_BYTES)

    def _encode_block(self, words: pa.Array) -> pa.Array:
        data, bounds = flatten_binary_array(words)
        mapped_text = (
            self._alphabet[np.insert(data, bounds[1:], self._fence)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (bounds + np.arange(len(bounds)))[:-1:_WORDS_PER_RUN].tolist()
        runs = [
            mapped_text[start:stop]
            for start, stop in pairwise([*starts, len(mapped_text)])
        ]
        encodings = self._library.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(map(attrgetter("ids"), encodings)), self._id_type
        )
        sep_indices = np.flatnonzero(ids == self._fence_id)
        return to_binary_array(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer only applies the byte-level regex and splitting preserves its added tokens."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe_texts = pa.array([f"a{token.content}" for token in added_tokens], pa.binary())
    return (
        tokenizer.normalizer is None
        and pre_tokenizer_config.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and not any(token.rstrip or token.content.isalpha() for token in added_tokens)
        and len(split_at_safe_boundaries(probe_texts)[0]) == len(added_tokens)
    )
