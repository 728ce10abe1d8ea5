"""Build an inverted index per segment and rank its documents with term-at-a-time scoring.

See Moffat and Zobel, "Self-indexing inverted files for fast text retrieval", 1996. Their *continue* strategy
caps the number of accumulators; this version stops creating them once new ones can no longer change the result.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallytrace.llm.kernels.ragged import (
    iter_balanced_ranges,
    to_binary_array,
    split_into_blocks,
    sizes_to_bounds,
    flatten_binary_array,
    coalesce_batches,
)
from tallytrace.llm.kernels.words import SPACE, find_words

POSTINGS_SCHEMA = "segment long, term binary, n_documents long, n_occurrences long, postings binary, doc_ids array<long>"
# Sentinel term whose row lists every document in a segment, storing document length in the frequency field.
DOC_LIST_TERM = b""

_POSTING_DTYPE = np.dtype([("frequency", "<u4"), ("document", "<u4")])
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, so that scores don't depend on the order in which terms are summed."""

    k1_tenths: int = 8
    b_percent: int = 75

    def dampers(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization term. The intermediate product may exceed 64 bits."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_documents) // max(n_terms, 1)
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def impacts(frequencies: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the contribution of a term with weight 1 to each document's score."""
        return (
            10**9
            * np.int64(frequencies)
            // (1000 * np.int64(frequencies) + length_norms)
        )


class PostingList(NamedTuple):
    """A term's ``documents`` in ascending order, their ``impacts`` and the maximum impact (``highest``)."""

    documents: np.ndarray
    impacts: np.ndarray
    highest: int


def invert(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Index ``(row_no, doc_id, text)`` rows into ``POSTINGS_SCHEMA`` rows. A segment's ID is its first ``row_no``."""
    for batch in coalesce_batches(batches, segment_bytes // 2):
        for start, stop in iter_balanced_ranges(
            flatten_binary_array(batch["text"])[1], segment_bytes
        ):
            yield from pa.table(_build_segment(batch[start:stop])).to_batches(1 << 16)


def _build_segment(rows: pa.RecordBatch) -> dict:
    terms, lengths = zip(
        *map(_extract_terms, split_into_blocks(rows["text"], _BLOCK_BYTES))
    )
    terms = pc.dictionary_encode(pa.concat_arrays(terms))
    lengths = np.concatenate(lengths)
    documents = np.arange(len(rows), dtype=np.uint32)
    term_doc_keys = np.int64(terms.indices.to_numpy()) << 32 | documents.repeat(lengths)
    term_doc_keys, frequencies = np.unique(term_doc_keys, return_counts=True)
    doc_frequencies = np.bincount(term_doc_keys >> 32)

    postings = np.empty(len(rows) + len(term_doc_keys), _POSTING_DTYPE)
    postings["document"] = np.append(documents, np.uint32(term_doc_keys))
    postings["frequency"] = np.append(lengths, frequencies)
    id_bounds = pa.array(
        np.append(0, np.full(len(doc_frequencies) + 1, len(rows))), pa.int32()
    )
    return {
        "segment": np.full(len(doc_frequencies) + 1, rows["row_no"][0].as_py()),
        "term": pa.concat_arrays([pa.array([DOC_LIST_TERM]), terms.dictionary]),
        "n_documents": np.append(np.count_nonzero(lengths), doc_frequencies),
        "n_occurrences": np.append(
            lengths.sum(), np.bincount(terms.indices.to_numpy())
        ),
        "postings": to_binary_array(
            postings.view("<u8"), sizes_to_bounds(np.append(len(rows), doc_frequencies))
        ),
        "doc_ids": pa.ListArray.from_arrays(id_bounds, rows["doc_id"]),
    }


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all normalized terms in order, and the term count of each text."""
    data, bounds = flatten_binary_array(texts)
    words = find_words(
        to_binary_array(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            bounds,
        )
    )
    return to_binary_array(
        words.data[words.data != SPACE], sizes_to_bounds(words.ends - words.starts)
    ), np.diff(words.bounds)


def rank_segment(
    rows: pa.Table, limit: int, scoring: Bm25, n_documents: int, n_terms: int
) -> pa.Table:
    """Return each query's top ``limit`` documents in one segment, given the postings of the query terms.

    Each row has the term's ``weight`` and, in ``asked``, every ``query`` containing it with its count (``repeats``).
    """
    rows = rows.sort_by([("weight", "descending"), ("term", "descending")])
    postings, bounds = flatten_binary_array(
        rows["postings"].combine_chunks(), _POSTING_DTYPE
    )
    doc_ids = rows["doc_ids"][-1].values
    length_norms = scoring.dampers(
        postings["frequency"][bounds[-2] :], n_documents, n_terms
    )
    documents = np.int64(postings["document"][: bounds[-2]])
    impacts = scoring.impacts(
        postings["frequency"][: bounds[-2]], length_norms[documents]
    )

    terms_by_query = defaultdict(list)
    for term, start, stop in zip(
        rows.select(["weight", "asked"]).to_pylist(), bounds, bounds[1:-1]
    ):
        posting_list = PostingList(
            documents[start:stop], impacts[start:stop], int(impacts[start:stop].max())
        )
        for entry in term["asked"]:
            terms_by_query[entry["query"]].append(
                (term["weight"] * entry["repeats"], posting_list)
            )

    doc_id_ranks = pc.rank(doc_ids).to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for query, terms in terms_by_query.items():
        candidates, scores = accumulate_scores(terms, len(doc_ids), limit)
        top_indices = np.lexsort([doc_id_ranks[candidates], -scores])[:limit]
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query),
                    candidates[top_indices],
                    scores[top_indices],
                ]
            )
        )
    query, document, score = np.concatenate(results, axis=1)
    return pa.table({"query": query, "doc_id": doc_ids.take(document), "score": score})


def accumulate_scores(
    terms: Sequence[tuple[int, PostingList]], n_documents: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate documents, including the top ``limit`` and all ties, with their exact positive scores.

    ``terms`` are weighted posting lists, rarest first. Accumulators are created until the remaining terms combined
    can't raise a new document to the ``limit``-th partial score. After that, only existing candidates are scored.
    """
    max_remaining = sum(weight * postings.highest for weight, postings in terms)
    pending_terms = iter(terms)
    accumulators = np.zeros(n_documents, np.int64)
    top_score = 0
    for weight, postings in pending_terms:
        accumulators[postings.documents] = updated = (
            accumulators[postings.documents] + weight * postings.impacts
        )
        max_remaining = max_remaining - weight * postings.highest
        top_score = max(top_score, updated.max())
        if (
            top_score > max_remaining
            and np.count_nonzero(accumulators > max_remaining) >= limit
        ):
            break

    candidates = np.flatnonzero(accumulators)
    scores = accumulators[candidates]
    for weight, postings in pending_terms:
        is_competitive = scores + max_remaining >= np.partition(scores, -limit)[-limit]
        candidates = candidates[is_competitive]
        scores = scores[is_competitive]
        positions = postings.documents[:-1].searchsorted(candidates)
        scores += (
            weight
            * postings.impacts[positions]
            * (postings.documents[positions] == candidates)
        )
        max_remaining -= weight * postings.highest
    return candidates, scores
