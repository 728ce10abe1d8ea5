"""Align two tokenizations of the same texts by their overlapping byte spans."""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from tallytrace.llm.kernels.pieces import LibraryTokenizer, map_distinct_values
from tallytrace.llm.kernels.ragged import (
    to_binary_array,
    sizes_to_bounds,
    flatten_binary_array,
    flatten_list_array,
    concat_rows,
    to_list_array,
    bounds_to_row_indices,
)
from tallytrace.llm.kernels.words import SPACE

_PIECE_SPACE = "▁"
# Separators after a token ID in serialized groups: within a side, between sides, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


class TokenizerPair:
    """A byte-level BPE ``tokenizers`` model (side A) and a ``sentencepiece`` model that prepends a space (side B)."""

    def __init__(self, model_a: bytes, model_b: bytes):
        config = json.loads(model_a)
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        self._models = {".json": json.dumps(config).encode(), ".model": model_b}
        self.spellings = _byte_level_token_bytes(config), _sentencepiece_token_bytes(
            model_b
        )
        self.id_type = np.dtype(
            "<u2" if max(map(len, self.spellings)) <= 1 << 16 else "<u4"
        )
        self._b_splits_words = not any(
            map(re.compile(rb"[^ ] ").search, self.spellings[1].to_pylist())
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the token ID lists of both sides. Each tokenizer encodes every distinct word in the batch once."""
        tokenizer_a, tokenizer_b = self._libraries
        words, bounds = (
            _split_on_spaces(texts)
            if self._b_splits_words
            else (texts, np.arange(len(texts) + 1))
        )
        packed = tokenizer_a.encode(_prepend_space(texts)), concat_rows(
            map_distinct_values(tokenizer_b.encode, words), bounds
        )
        return [
            to_list_array(*flatten_binary_array(ids, tokenizer.id_type))
            for ids, tokenizer in zip(packed, self._libraries)
        ]

    @cached_property
    def labels(self) -> pa.Array:
        """Lookup table of every token ID as a decimal string, suffixed with each separator."""
        indices = np.arange(max(map(len, self.spellings)) * len(_SEPARATORS))
        ids = pa.array(indices // len(_SEPARATORS))
        separators = pa.array(_SEPARATORS).take(indices % len(_SEPARATORS))
        return pc.binary_join_element_wise(ids.cast(pa.string()), separators, "")

    @cached_property
    def _libraries(self) -> list[LibraryTokenizer]:
        return [
            LibraryTokenizer(suffix, model) for suffix, model in self._models.items()
        ]


class Tokens(NamedTuple):
    """One side's token ``ids``, their per-text ``bounds``, and their byte ``offsets`` in the concatenated texts."""

    ids: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def frame(self) -> pd.DataFrame:
        """Return a DataFrame with one row per ``token``, with its ``document`` index and ``start`` offset."""
        columns = {
            "document": bounds_to_row_indices(self.bounds),
            "start": self.offsets[:-1],
            "token": np.arange(len(self.ids)),
        }
        return pd.DataFrame(columns, copy=False)


class Alignment:
    """Token alignment for a batch of texts. Each public method returns one value per text."""

    def __init__(
        self, pair: TokenizerPair, texts: pa.Array, encoded: Sequence[pa.Array]
    ):
        self._pair = pair
        self._a, self._b = _get_lossless_tokens(texts, encoded, pair.spellings)
        self._overlaps = indices_a, indices_b = find_overlapping_tokens(
            self._a.frame(), self._b.frame()
        )
        group_ends = np.flatnonzero(
            self._a.offsets[1:].take(indices_a) == self._b.offsets[1:].take(indices_b)
        )
        self._last_a = indices_a.take(group_ends)
        self._last_b = indices_b.take(group_ends)
        self._group_bounds = self._last_a.searchsorted(self._a.bounds)

    def n_a(self) -> np.ndarray:
        return np.diff(self._a.bounds)

    def n_b(self) -> np.ndarray:
        return np.diff(self._b.bounds)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_bounds)

    def ids_a(self) -> pa.Array:
        return to_list_array(np.int32(self._a.ids), self._a.bounds)

    def ids_b(self) -> pa.Array:
        return to_list_array(np.int32(self._b.ids), self._b.bounds)

    def overlaps(self) -> pa.Array:
        (indices_a, indices_b), a, b = self._overlaps, self._a, self._b
        bounds = indices_a.searchsorted(a.bounds)
        first_a, first_b = (
            side.bounds[bounds_to_row_indices(bounds)] for side in (a, b)
        )
        start = (
            np.maximum(a.offsets[indices_a], b.offsets[indices_b]) - a.offsets[first_a]
        )
        end = (
            np.minimum(a.offsets[indices_a + 1], b.offsets[indices_b + 1])
            - a.offsets[first_a]
        )
        fields = list(np.int32([indices_a - first_a, indices_b - first_b, start, end]))
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["a", "b", "start", "end"]), bounds
        )

    def links(self) -> pa.Array:
        ids = [self._a.ids.take(self._last_a), self._b.ids.take(self._last_b)]
        return to_binary_array(
            np.stack(ids, axis=1, dtype=self._pair.id_type).ravel(),
            2 * self._group_bounds,
        )

    def groups(self) -> pa.Array:
        sizes = np.stack(
            [np.diff(last, prepend=-1) for last in (self._last_a, self._last_b)], axis=1
        )
        is_a = np.tile([True, False], len(sizes)).repeat(sizes.ravel())
        labels_a, labels_b = (
            np.int32(side.ids) * len(_SEPARATORS) for side in (self._a, self._b)
        )
        labels_a[self._last_a] += _SEPARATORS.index("|")
        labels_b[self._last_b] += _SEPARATORS.index(";")
        labels_b[self._b.bounds[1:][self.n_b() > 0] - 1] += 1
        labels = np.empty(len(is_a), np.int32)
        labels[np.flatnonzero(is_a)], labels[np.flatnonzero(~is_a)] = labels_a, labels_b
        return concat_rows(
            self._pair.labels.take(labels), self._a.bounds + self._b.bounds
        ).view(pa.string())


def find_overlapping_tokens(
    a: pd.DataFrame, b: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of overlapping tokens, in order. Two tokens overlap if one contains the other's start."""

    def find_covering_tokens(
        starts_df: pd.DataFrame, tokens_df: pd.DataFrame
    ) -> np.ndarray:
        joined_df = pd.merge_asof(
            starts_df[["document", "start"]], tokens_df, on="start", by="document"
        )
        return joined_df["token"].to_numpy(np.int64)

    # A pair's index sum strictly increases along a text, so indexing by it sorts and deduplicates the pairs.
    indices_a = np.full(len(a) + len(b), -1)
    all_a = np.arange(len(a))
    covering_a = find_covering_tokens(b, a)
    indices_a[all_a + find_covering_tokens(a, b)] = all_a
    indices_a[covering_a + np.arange(len(b))] = covering_a
    index_sums = np.flatnonzero(indices_a >= 0)
    indices_a = indices_a.take(index_sums)
    return indices_a, index_sums - indices_a


def _get_lossless_tokens(
    texts: pa.Array, encoded: Sequence[pa.Array], vocabs: Sequence[pa.Array]
) -> list[Tokens]:
    """Return each side's tokens, keeping only those of non-empty texts that round-trip exactly on both sides."""
    sides = []
    is_lossless = pc.greater(pc.binary_length(texts), 0)
    for id_lists, vocab in zip(encoded, vocabs):
        ids, bounds = flatten_list_array(id_lists)
        token_bytes = vocab.take(ids)
        is_lossless = pc.and_(
            is_lossless,
            pc.equal(concat_rows(token_bytes, bounds), _prepend_space(texts)),
        )
        sides.append(
            Tokens(ids, bounds, np.int64(flatten_binary_array(token_bytes)[1]))
        )
    if not is_lossless.false_count:
        return sides
    is_lossless = is_lossless.to_numpy(zero_copy_only=False)
    for index, (ids, bounds, offsets) in enumerate(sides):
        mask = is_lossless.repeat(np.diff(bounds))
        sides[index] = Tokens(
            ids[mask],
            sizes_to_bounds(np.diff(bounds) * is_lossless),
            sizes_to_bounds(np.diff(offsets)[mask]),
        )
    return sides


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts, 0, 0, b" ")


def _split_on_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on each space that follows a non-space and doesn't end its text. Side B restores the dropped space."""
    data, bounds = flatten_binary_array(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    is_split[bounds], is_split[bounds - 1] = False, False
    split_offsets = np.flatnonzero(is_split)
    splits_before = split_offsets.searchsorted(bounds)
    split_offsets -= np.arange(len(split_offsets))
    return to_binary_array(
        data[~is_split[:-1]],
        np.insert(split_offsets, splits_before, bounds - splits_before),
    ), splits_before + np.arange(len(bounds))


def _byte_level_token_bytes(config: dict) -> pa.Array:
    """Decode each token to bytes. Printable bytes are stored as is, and the rest as code points from 256, in order."""
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    byte_decoder = dict(
        zip(
            (point for point in alphabet if point > 0xFF),
            sorted(set(range(256)) - set(alphabet)),
        )
    )
    entries = config["model"]["vocab"].items()
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in entries
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
    )


def _sentencepiece_token_bytes(model: bytes) -> pa.Array:
    processor = SentencePieceProcessor(model_proto=model)
    ids = list(range(processor.vocab_size()))
    pieces = zip(
        (piece.replace(_PIECE_SPACE, " ") for piece in processor.id_to_piece(ids)),
        processor.is_byte(ids),
    )
    return pa.array(
        [
            bytes.fromhex(piece[3:5]) if is_byte else piece.encode()
            for piece, is_byte in pieces
        ]
    )
