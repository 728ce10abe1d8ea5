"""Vectorized byte-level BPE that applies merges in rank order across all distinct words in a block."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallytrace.llm.kernels.pieces import (
    split_at_safe_boundaries,
    map_distinct_values,
    partition_word_pieces,
)
from tallytrace.llm.kernels.ragged import (
    to_binary_array,
    sizes_to_bounds,
    map_blocks,
    decode_texts,
    flatten_binary_array,
    concat_rows,
)

# Pre-tokenization pattern that splits text into words. BPE merges never cross word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = np.iinfo(np.int32).max
_ID_DTYPE = "<i4"
_STEP = 1 << 18
_REPLAY_BYTES = 3 << 20


def build_merge_table(tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ``left << 32 | right`` keys and merged ranks for all token pairs that concatenate to a token."""
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    merges = sorted(
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    pair_keys, pair_ranks = zip(*merges, (np.iinfo(np.int64).max, _NONE))
    return np.array(pair_keys, np.int64), np.array(pair_ranks, np.int32)


class Vocabulary:
    """Tokens in rank order, with their table from ``build_merge_table``. Ids equal ranks and are packed in 4 bytes."""

    def __init__(
        self, tokens: Sequence[bytes], pair_keys: np.ndarray, pair_ranks: np.ndarray
    ):
        self._tokens = pa.array(tokens, pa.binary())
        self._pair_keys = pair_keys
        self._pair_ranks = pair_ranks
        self._byte_ids = pc.index_in(
            pa.array([bytes([byte]) for byte in range(256)]), self._tokens
        ).to_numpy()
        parts = np.stack([pair_keys[:-1] >> 32, pair_keys[:-1] & 0xFFFFFFFF])
        self.parts_of_lower_ranks = set(parts[parts > pair_ranks[:-1]].tolist())

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged rank, or ``_NONE`` (greater than any rank) if the pair has no merge."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NONE
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        pieces, bounds = split_at_safe_boundaries(texts)
        return concat_rows(map_distinct_values(self._encode_pieces, pieces), bounds)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""

        def decode_block(block: pa.Array) -> pa.Array:
            values, bounds = flatten_binary_array(block, _ID_DTYPE)
            return concat_rows(self._tokens.take(values), bounds)

        return map_blocks(decode_block, ids, _STEP)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        plain_words, other_pieces, positions = partition_word_pieces(pieces)
        # This regex engine matches the same Unicode letters as tiktoken; the regex package uses newer Unicode versions.
        pre_tokenize = Split(Regex(WORD_PATTERN), "isolated").pre_tokenize_str
        matches = [
            [word for word, _ in pre_tokenize(piece)]
            for piece in decode_texts(other_pieces)
        ]
        words = pa.concat_arrays(
            [plain_words, pa.array(chain.from_iterable(matches), pa.binary())]
        )
        bounds = sizes_to_bounds(
            [1] * len(plain_words) + [len(piece_words) for piece_words in matches]
        )
        return concat_rows(
            map_distinct_values(self._encode_words, words, _REPLAY_BYTES), bounds
        ).take(positions)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, bounds = flatten_binary_array(words)
        ids = self._byte_ids[data]
        # A word found in the vocabulary maps directly to its token, even if no merge sequence produces it.
        word_ids = pc.index_in(words, self._tokens).fill_null(_NONE).to_numpy()
        ids[np.repeat(word_ids != _NONE, np.diff(bounds))] = _NONE
        ids[bounds[:-1][word_ids != _NONE]] = word_ids[word_ids != _NONE]
        return _MergeReplay(self, ids, bounds).run()


class _PairIndex:
    """An inverted index from merge rank to pair positions, drained lowest rank first. Entries may be stale."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()][
            : len(ranks)
        ]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._positions:
                heapq.heappush(self._ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            yield rank, np.concatenate(self._positions.pop(rank))


class _MergeReplay:
    """BPE merge state for a batch of words: one doubly linked list of tokens, with sentinels around each word."""

    def __init__(self, vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray):
        self._rank_of = vocabulary.rank_of
        self._may_interrupt = vocabulary.parts_of_lower_ranks
        self._ids = np.insert(ids, bounds, _NONE)
        self._bounds = bounds + np.arange(len(bounds))
        positions = np.arange(len(self._ids), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pair_rank = np.full(len(positions), _NONE, np.int32)
        self._index = _PairIndex()
        for start in range(0, len(positions), _STEP):
            self._register(positions[:-1][start : start + _STEP])

    def run(self) -> pa.Array:
        """Apply all merges and return the resulting packed ids for each word."""
        for rank, positions in self._index.drain():
            if len(valid_positions := positions[self._pair_rank[positions] == rank]):
                self._merge(rank, self._due(rank, np.sort(valid_positions)))
        remaining = np.flatnonzero(self._ids != _NONE)
        return to_binary_array(
            self._ids[remaining].astype(_ID_DTYPE),
            np.searchsorted(remaining, self._bounds),
        )

    def _register(self, positions: np.ndarray) -> None:
        self._pair_rank[positions] = ranks = self._rank_of(
            self._ids[positions], self._ids[self._after[positions]]
        )
        self._index.add(ranks, positions)

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping positions to merge, from left to right.

        If a merge creates a lower-rank pair, the later positions in that word are requeued.
        """
        selected = positions
        if (overlaps := self._after[positions[:-1]] == positions[1:]).any():
            indices = np.arange(len(positions))
            selected = positions[
                (
                    indices
                    - np.maximum.accumulate(
                        np.where(np.append(False, overlaps), 0, indices)
                    )
                )
                % 2
                == 0
            ]
        if rank not in self._may_interrupt:
            return selected

        merged_ids = np.full(len(selected), rank)
        following = self._after[self._after[selected]]
        preceding_ids = np.where(
            np.append(False, following[:-1] == selected[1:]),
            rank,
            self._ids[self._before[selected]],
        )
        min_ranks = np.minimum(
            self._rank_of(preceding_ids, merged_ids),
            self._rank_of(merged_ids, self._ids[following]),
        )
        if not len(interrupting := selected[min_ranks < rank]):
            return selected
        word_starts = self._bounds[np.searchsorted(self._bounds, positions) - 1]
        deferred = positions[
            np.searchsorted(interrupting, positions)
            > np.searchsorted(interrupting, word_starts)
        ]
        self._index.add(np.full(len(deferred), rank), deferred)
        return np.setdiff1d(selected, deferred, assume_unique=True)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._after[positions]
        following = self._after[right_positions]
        self._ids[positions] = rank
        self._ids[right_positions] = self._pair_rank[right_positions] = _NONE
        self._after[positions], self._before[following] = following, positions
        preceding = self._before[positions]
        self._register(
            np.concatenate(
                [
                    preceding[:1],
                    preceding[1:][preceding[1:] != positions[:-1]],
                    positions,
                ]
            )
        )
