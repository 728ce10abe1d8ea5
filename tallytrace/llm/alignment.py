"""Align two tokenizations of a corpus, for distillation between models with different vocabularies."""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tallytrace.llm.documents import (
    pack_documents,
    apply_text_kernel,
    text_bytes,
    unpack_documents,
)
from tallytrace.llm.kernels.ragged import (
    iter_balanced_ranges,
    split_into_blocks,
    flatten_binary_array,
    row_sums,
)
from tallytrace.llm.kernels.token_spans import Alignment, TokenizerPair

ENCODING_BYTES = 16 << 20
ALIGNING_BYTES = 1 << 18

ALIGNMENT_FIELDS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "overlaps": "array<struct<a int, b int, start int, end int>>",
    "groups": "string",
    "links": "binary",
}


class TokenAligner:
    """Aligns tokenizer A (a byte-level BPE ``.json``) with B (a SentencePiece ``.model`` that adds a leading space).

    A encodes the text with a space prepended, and B encodes it as is. Neither adds special tokens, and
    special-token strings in the input are treated as plain text.
    """

    def __init__(self, file_a: Path, file_b: Path):
        self._pair = TokenizerPair(file_a.read_bytes(), file_b.read_bytes())

    def align(
        self, documents: DataFrame, fields: Sequence[str] = tuple(ALIGNMENT_FIELDS)
    ) -> DataFrame:
        """Add the requested alignment ``fields`` for each ``text``, replacing any columns with the same names.

        - ``ids_a`` and ``ids_b`` are the token ids, and ``n_a`` and ``n_b`` are the token counts.
        - ``overlaps`` holds the indices of every pair of overlapping tokens and their shared byte range,
          with offsets measured from the prepended space.
        - Shared token boundaries split the text into ``n_groups`` ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``.
        - ``links`` packs the last A and B ids of each group, for ``link_counts`` and ``with_support``.

        Rows are aligned independently, including duplicates, with no shuffle. A text has no tokens if it is null,
        empty, or not reproduced exactly by both tokenizers. A long text is aligned whole in a separate block,
        using about 100 times its size in memory. Empty input produces empty output.
        """
        if unknown := set(fields) - set(ALIGNMENT_FIELDS):
            raise ValueError(
                f"Unknown parts {sorted(unknown)}; choose from {list(ALIGNMENT_FIELDS)}"
            )
        tokenizers = self._pair
        names = list(fields)
        block_sizes = (ENCODING_BYTES, ALIGNING_BYTES)

        @arrow_udf(", ".join(f"{name} {ALIGNMENT_FIELDS[name]}" for name in names))
        def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (
                block
                for batch in batches
                for block in split_into_blocks(batch, block_sizes[0])
            ):
                encoded = tokenizers.encode(texts)
                for start, stop in iter_balanced_ranges(
                    flatten_binary_array(texts)[1], block_sizes[1]
                ):
                    alignment = Alignment(
                        tokenizers,
                        texts[start:stop],
                        [ids[start:stop] for ids in encoded],
                    )
                    yield pa.StructArray.from_arrays(
                        [getattr(alignment, name)() for name in names], names
                    )

        packed_df = pack_documents(
            documents, found=align_batches.asNondeterministic()(text_bytes())
        )
        return unpack_documents(
            packed_df, **{name: col("found")[name] for name in names}
        )

    def link_counts(self, aligned: DataFrame) -> DataFrame:
        """Count ``n_links`` per (``id_a``, ``id_b``), flagging the most frequent pairs for each B id as ``is_best``.

        In a linked pair, one token is a suffix of the other. A token therefore pairs with at most about one shorter
        token per byte, so the result size is bounded by the vocabularies regardless of corpus size.
        """
        link_type = self._link_type()
        id_bits = 8 * self._pair.id_type.itemsize

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links, counts = pc.value_counts(
                    flatten_binary_array(batch["links"], link_type)[0]
                ).flatten()
                yield pa.record_batch(
                    [*np.divmod(np.int64(links), 1 << id_bits), counts],
                    ["id_b", "id_a", "n"],
                )

        counts = aligned.select("links").mapInArrow(
            count_links, "id_b long, id_a long, n long"
        )
        is_best = col("n_links") == F.max("n_links").over(Window.partitionBy("id_b"))
        return (
            counts.groupBy("id_a", "id_b")
            .agg(F.sum("n").alias("n_links"))
            .withColumn("is_best", is_best)
        )

    def with_support(self, aligned: DataFrame, counts: DataFrame) -> DataFrame:
        """Add each row's link count (``n_links``), best-link count (``n_best``) and sum of pair counts (``count_sum``).

        ``counts`` is the output of ``link_counts`` and is shipped in the task closure. Missing pairs count as 0.
        """
        link_type = self._link_type()
        table = counts.toArrow()
        ids = np.stack(
            [table["id_a"].to_numpy(), table["id_b"].to_numpy()], axis=1
        ).astype(self._pair.id_type)
        known_links = pa.array(ids.view(link_type).ravel())
        metrics = [
            np.append(table[name].to_numpy(), 0) for name in ("is_best", "n_links")
        ]
        names = ["n_links", "n_best", "count_sum"]

        def sum_support(packed_links: pa.Array) -> pa.Array:
            links, bounds = flatten_binary_array(packed_links, link_type)
            indices = (
                pc.index_in(links, known_links).fill_null(len(known_links)).to_numpy()
            )
            sums = (row_sums(metric.take(indices), bounds) for metric in metrics)
            return pa.StructArray.from_arrays([np.int64(np.diff(bounds)), *sums], names)

        stats = apply_text_kernel(
            "links",
            ", ".join(f"{name} long" for name in names),
            lambda: sum_support,
            ENCODING_BYTES,
        )
        return unpack_documents(
            pack_documents(aligned, found=stats),
            **{name: col("found")[name] for name in names},
        )

    def _link_type(self) -> np.dtype:
        return np.dtype(f"<u{2 * self._pair.id_type.itemsize}")
