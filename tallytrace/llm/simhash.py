"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within distance ``d`` only if their Hamming balls of half that radius share a variant. Every
distinct fingerprint therefore emits its ball, and the variants are partitioned into *cells* by their lowest bits.
All variants of one fingerprint for one cell are shuffled as a single row and enumerated after the shuffle.
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    xxhash64,
)

from tallytrace.distributed.joins import lookup_join, spread
from tallytrace.distributed.scratch import scratch_scope
from tallytrace.llm.components import connected_components
from tallytrace.llm.documents import (
    document_key,
    pack_documents,
    apply_text_kernel,
    store,
    unpack_documents,
)
from tallytrace.llm.kernels.balls import collide_variants, fingerprint_texts, flip_masks
from tallytrace.llm.sieve import split_by_bloom_filter

USUAL_CELL_VARIANTS = 1 << 18
MAX_CELL_VARIANTS = 1 << 21
_SPLIT_BITS = 8


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Documents match if their word shingle fingerprints differ in at most ``max_distance`` bits."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the SimHash: the bits set in the XXH64 of more than half of a text's shingles, counting duplicates.

        ASCII letters are lower-cased, and words are joined by a single space. A text shorter than
        ``shingle_words`` is a single shingle, and a null or blank text has fingerprint 0.
        """
        kernel = partial(
            fingerprint_texts, shingle_words=self.shingle_words, seed=self.seed
        )
        return apply_text_kernel(text, "long", lambda: kernel)


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are. Duplicate
    rows are all counted, and other columns are ignored. Texts are not truncated. Empty input produces empty output.
    """
    id_columns = (
        col("document.doc_id"),
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
    )
    return _assign_duplicate_groups(documents, settings).select(
        *id_columns, "group_size"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Deduplicate to one unchanged row per group, choosing the smallest id (nulls last) and breaking ties by hash."""
    duplicates = _assign_duplicate_groups(documents, settings).where(
        col("group_size") > 1
    )
    candidates, unique = split_by_bloom_filter(
        pack_documents(documents, document=document_key()), duplicates, "document"
    )
    distinct_candidates = candidates.groupBy("document").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    deduplicated = distinct_candidates.join(
        duplicates.where(col("document") != col("keeper")).distinct(),
        "document",
        "left_anti",
    )
    return unpack_documents(unique.unionByName(deduplicated))


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(left, right)`` edges spanning the connected components of distinct fingerprints within ``max_distance``.

    The number of cells scales with the number of fingerprints, and an oversized cell is split on additional bits
    until it fits in a task. Candidate pairs are deduplicated and verified within their cell, which returns
    only a spanning forest of them.
    """
    radius = (max_distance + 1) // 2
    depth = min(
        64,
        (
            fingerprints.count() * _hamming_ball_size(64, radius) // USUAL_CELL_VARIANTS
        ).bit_length(),
    )
    rows = _expand_bit_flips(
        fingerprints.withColumn("flipped", lit(0).cast("long")), 0, depth, radius
    )
    finalized = []
    while depth < 64:
        n_variants = lit(
            [
                _hamming_ball_size(64 - depth, radius - n_flipped)
                for n_flipped in range(radius + 1)
            ]
        )[bit_count("flipped")]
        cell_sizes = rows.groupBy("cell").agg(F.sum(n_variants).alias("variants"))
        if (
            oversized := store(cell_sizes.where(col("variants") > MAX_CELL_VARIANTS))
        ).isEmpty():
            break
        finalized.append(rows.join(oversized, "cell", "left_anti"))
        next_depth = min(64, depth + _SPLIT_BITS)
        rows, depth = (
            _expand_bit_flips(
                store(rows.join(oversized, "cell", "left_semi")),
                depth,
                next_depth,
                radius,
            ),
            next_depth,
        )

    cells = reduce(DataFrame.unionByName, finalized, rows).select(
        "depth", "cell", "fingerprint", "flipped"
    )
    find_edges = partial(collide_variants, max_distance=max_distance)
    return (
        spread(cells, ["cell"])
        .sortWithinPartitions("cell", "depth")
        .mapInArrow(find_edges, "left long, right long")
    )


def _assign_duplicate_groups(documents: DataFrame, settings: SimHash) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint``, group representative (``keeper``) and ``group_size``.

    Rows are aggregated by fingerprint first, and only the final salted join reads the individual rows again.
    """
    with scratch_scope() as keep:
        columns = (
            document_key().alias("document"),
            settings.fingerprint("text").alias("fingerprint"),
        )
        fingerprints = store(documents.select(*columns))
        distinct = store(
            fingerprints.groupBy("fingerprint").agg(
                F.min("document").alias("first"), count("*").alias("n")
            )
        )
        components = connected_components(
            link_similar_fingerprints(
                distinct.select("fingerprint"), settings.max_distance
            )
        )
        labelled = distinct.join(components, col("fingerprint") == col("node"), "left")
        members = store(
            labelled.select(
                *distinct.columns, coalesce("component", "fingerprint").alias("group")
            )
        )
        aggregates = (
            F.min("first").alias("keeper"),
            F.sum("n").alias("group_size"),
            count("*").alias("members"),
        )
        grouped = lookup_join(
            members,
            store(members.groupBy("group").agg(*aggregates)),
            ["group"],
            counts="members",
        )
        assignments = store(grouped.select("fingerprint", "n", "keeper", "group_size"))
        return keep(
            store(
                lookup_join(
                    fingerprints, assignments, ["fingerprint"], counts="n"
                ).drop("n")
            )
        )


def _expand_bit_flips(rows: DataFrame, low: int, high: int, radius: int) -> DataFrame:
    """Explode each row into every combination of flips in bits ``low`` to ``high - 1``, up to ``radius`` flips in total."""
    mask_lists = (
        ", ".join(f"{mask}L" for mask in flip_masks(low, high, radius - n_flipped))
        for n_flipped in range(radius + 1)
    )
    masks = array(*(expr(f"array({mask_list})") for mask_list in mask_lists))[
        bit_count("flipped")
    ]
    flipped = col("flipped").bitwiseOR(col("mask"))
    cell = (
        col("fingerprint")
        .bitwiseXOR(flipped)
        .bitwiseAND((1 << high) - 1 if high < 64 else -1)
    )
    return (
        spread(rows, ["fingerprint"])
        .select("fingerprint", "flipped", explode(masks).alias("mask"))
        .select(
            lit(high).alias("depth"),
            cell.alias("cell"),
            "fingerprint",
            flipped.alias("flipped"),
        )
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(comb(bits, flips) for flips in range(radius + 1))
