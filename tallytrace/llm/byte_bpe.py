"""Byte-level BPE encoding and decoding using the ranks in a ``.tiktoken`` file.

Each task collects the distinct words in its partition and applies all merges to them as a batch, in rank
order. An inverted index maps each token pair to its positions, and a merge updates only the affected
neighbours. No text is shuffled.
"""

from base64 import b64decode
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column

from tallytrace.llm.documents import Kernel, apply_text_kernel
from tallytrace.llm.kernels.merges import Vocabulary, build_merge_table

REPLAY_TEXT_BYTES = 20 << 20


class BytePairCodec:
    """Column functions that convert between text and token ids packed as little-endian unsigned 32-bit integers.

    There are no special tokens. Null is treated as empty, and malformed UTF-8 as U+FFFD. Each result is
    independent of other rows, and empty input produces empty output. A long text is split at safe
    boundaries across several merge batches, which doesn't change its ids.
    """

    def __init__(self, ranks_file: Path):
        lines = map(
            bytes.split, filter(bytes.strip, ranks_file.read_bytes().splitlines())
        )
        tokens_by_rank = {int(rank): b64decode(token) for token, rank in lines}
        if not {bytes([byte]) for byte in range(256)} <= set(tokens_by_rank.values()):
            raise ValueError(f"{ranks_file} lacks a rank for some single byte")
        tokens = [
            tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
        ]
        self._load = partial(Vocabulary, tokens, *build_merge_table(tokens))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed token ids."""
        return apply_text_kernel(
            text, "binary", lambda: self._load().encode, REPLAY_TEXT_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. An id outside the vocabulary range raises an error."""
        return apply_text_kernel(
            ids, "binary", lambda: self._load().decode, REPLAY_TEXT_BYTES
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode a text in a single UDF, returning a struct of its ``ids`` and ``decoded`` bytes."""

        def load_kernel() -> Kernel:
            vocabulary = self._load()

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = vocabulary.encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, vocabulary.decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return apply_text_kernel(
            text, "ids binary, decoded binary", load_kernel, REPLAY_TEXT_BYTES
        )
