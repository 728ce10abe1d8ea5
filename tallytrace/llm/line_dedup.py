"""Remove exact and near-duplicate lines across the corpus.

MinHash LSH generates candidate pairs, which are verified by the exact Jaccard similarity of their character
shingles. Union-find groups the matches, and one line is kept per connected component. Text is shuffled only for
the few lines that share an LSH bucket.
"""

from dataclasses import dataclass
from functools import partial
from string import whitespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    ltrim,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallytrace.distributed.joins import lookup_join, spread
from tallytrace.distributed.scratch import release, scratch_scope
from tallytrace.llm.components import connected_components
from tallytrace.llm.documents import (
    document_key,
    pack_documents,
    store,
    unpack_documents,
)
from tallytrace.llm.kernels.minhash import (
    MinHashBands,
    band_parcels,
    link_tiles,
    shared_entries,
)
from tallytrace.llm.kernels.prefixes import COUNTERS, count_shingles, prefix_entries
from tallytrace.llm.sieve import split_by_bloom_filter

ENTRIES_PER_SHARD = 1 << 18
LINES_PER_CHUNK = 256
BYTES_PER_CHUNK = 1 << 20
DIRECT_CHUNKS = 2


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate matching settings. The default bands give 99.8% recall at similarity 0.8, and more above it."""

    threshold: float = 0.8
    shingle_chars: int = 7
    bands: int = 20
    band_rows: int = 6
    seed: int = 42


def remove_similar_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep the first line of each near-duplicate cluster, rewrite ``text``, and add ``n_removed_lines``.

    Lines are split on ``\\n`` and ordered by ``doc_id``, nulls last, then by position. Blank lines are always
    kept, and lines shorter than a shingle only match exact duplicates. Every row is returned: with empty text
    if all its lines were removed, and unchanged if its text is null. Rows with the same id are ordered by a
    hash of their text; if that also matches, they are treated as one document and get the same result.
    An existing ``n_removed_lines`` column is overwritten. Lines are compared in full regardless of length, and
    empty input produces empty output.
    """
    rows = pack_documents(documents, document=document_key())
    with scratch_scope() as keep:
        removals = keep(_find_positions_to_remove(rows, similarity))

    joined = rows.join(removals, "document", "left")
    drop_positions = col("positions")
    text = when(drop_positions.isNull(), col("row.text")).otherwise(
        _drop_lines(col("row.text"), drop_positions)
    )
    return unpack_documents(
        joined,
        text=text,
        n_removed_lines=coalesce(array_size(drop_positions), lit(0)).cast("long"),
    )


def _drop_lines(text: Column, drop_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        return array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )

    # Bind the split to a lambda variable. As a column, a later filter would inline it and re-split once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _find_positions_to_remove(rows: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the ``positions`` of the duplicate lines to remove from each affected ``document``."""
    lines = (
        rows.select(
            "document",
            posexplode_outer(split("row.text", "\n")).alias("position", "line"),
        )
        .where(ltrim("line", lit(whitespace)) != "")
        .withColumns(
            {
                "line_id": unhex(sha2("line", 256).substr(1, 32)),
                "line_hash": xxhash64("line"),
            }
        )
        .withColumn("line", col("line").cast("binary"))
    )
    occurrences = store(
        lines.select("line_id", struct("document", "position").alias("place"))
    )
    components = _cluster_similar_lines(lines, occurrences.count(), similarity)

    distinct_lines = occurrences.groupBy("line_id").agg(
        F.min("place").alias("place"), F.count("*").alias("copies")
    )
    matched_lines = store(
        _with_component(distinct_lines, components)
        .where((col("copies") > 1) | col("node").isNotNull())
        .drop("node")
    )
    first_by_component = _per_group(matched_lines, "component", first=F.min("place"))
    first_by_line = store(
        lookup_join(
            matched_lines, first_by_component, ["component"], counts="n"
        ).select("line_id", "copies", "first")
    )
    duplicates = lookup_join(
        occurrences, first_by_line, ["line_id"], counts="copies"
    ).where(col("place") != col("first"))
    return store(
        duplicates.select("place.*")
        .groupBy("document")
        .agg(collect_set("position").alias("positions"))
    )


def _cluster_similar_lines(
    lines: DataFrame, count: int, similarity: LineSimilarity
) -> DataFrame:
    """Cluster distinct lines into connected components of near-duplicates, keyed by ``line_id``.

    A candidate group (``circle``) merges the LSH buckets with the same minimum line hash, so every candidate
    pair shares a group and each line belongs to few. Large groups are first split into chunks that all include
    the smallest line id (``hub``), which connects many near-duplicates in linear time. If few lines remain
    outside the largest component, they are compared with every chunk. If many remain, as with templated lines,
    a prefix filter finds all potentially similar pairs instead.
    """
    candidate_groups = _build_candidate_groups(lines, count, similarity)
    texts = store(
        split_by_bloom_filter(lines, candidate_groups, "line_hash")[0]
        .select("line_hash", "line_id", "line")
        .distinct()
    )
    weight = greatest(length("line") / BYTES_PER_CHUNK, lit(1 / LINES_PER_CHUNK))
    members = store(
        candidate_groups.join(texts, "line_hash").select(
            "circle", "line_id", weight.alias("weight")
        )
    )
    group_sizes = _per_group(
        members, "circle", chunks=ceil(F.sum("weight")), hub=F.min("line_id")
    )

    is_hub = col("line_id") == col("hub")
    chunks = col("chunks")
    chunk_ids = when(is_hub, sequence(lit(0), chunks - 1)).otherwise(
        array(_assign_chunk(chunks))
    )
    tiles = lookup_join(members, group_sizes, ["circle"], counts="n").withColumn(
        "tile", explode(chunk_ids)
    )
    components = connected_components(_verified_links(tiles, texts, similarity))
    if (large_groups := group_sizes.where(chunks > 1)).isEmpty():
        return components
    unresolved = _with_component(
        lookup_join(members, large_groups, ["circle"], "left_semi", counts="n"),
        components,
    )
    unresolved = _flag_outside_largest_component(
        store(unresolved.withColumn("leads", lit(True)))
    )
    needs_prefix_filter = col("outside_weight") > DIRECT_CHUNKS
    prefix_candidates = store(
        unresolved.where(needs_prefix_filter)
        .select("line_id", "weight", "component")
        .distinct()
    )
    if not prefix_candidates.isEmpty():
        unresolved = unresolved.where(~needs_prefix_filter).union(
            _flag_outside_largest_component(
                _build_prefix_groups(prefix_candidates, texts, similarity)
            )
        )
    return connected_components(
        _verified_links(_build_comparison_tiles(unresolved), texts, similarity).union(
            components
        )
    )


def _build_candidate_groups(
    lines: DataFrame, count: int, similarity: LineSimilarity
) -> DataFrame:
    """Return ``(circle, line_hash)`` group memberships for lines that share an LSH bucket with another line."""
    bands = MinHashBands(
        similarity.shingle_chars,
        similarity.bands,
        similarity.band_rows,
        similarity.seed,
    )
    hash_to_buckets = partial(
        band_parcels,
        bands=bands,
        shards=1 + count * similarity.bands // ENTRIES_PER_SHARD,
    )
    entries = store(
        lines.select("line_hash", "line")
        .mapInArrow(
            hash_to_buckets,
            "shard long, shared boolean, buckets binary, line_hashes binary",
        )
        .groupBy("shard")
        .applyInArrow(shared_entries, "bucket long, line_hash long")
    )
    group_ids = _per_group(entries, "bucket", circle=F.min("line_hash"))
    candidate_groups = store(
        lookup_join(entries, group_ids, ["bucket"], counts="n")
        .select("circle", "line_hash")
        .distinct()
    )
    release(entries, group_ids)
    return candidate_groups


def _build_prefix_groups(
    lines: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Regroup lines by shared rare shingles. Every similar pair shares a group where at least one has ``leads`` set."""
    lines_with_text = store(lines.join(texts, "line_id").select(*lines.columns, "line"))
    shingle_chars = similarity.shingle_chars
    partial_counts = lines_with_text.mapInArrow(
        partial(count_shingles, shingle_chars=shingle_chars), "counter long, n long"
    )
    counters, totals = partial_counts.groupBy("counter").sum("n").toArrow().columns
    counts = np.bincount(counters.to_numpy(), totals.to_numpy(), COUNTERS).astype(
        np.float32
    )

    # Hashed counters never undercount, so a shingle with a count of 1 cannot occur in another line.
    extract_prefixes = partial(
        prefix_entries,
        counts=counts,
        shingle_chars=shingle_chars,
        threshold=similarity.threshold,
        least_count=2,
    )
    schema = (
        "line_id binary, weight double, component binary, shingle long, leads boolean"
    )
    entries = store(lines_with_text.mapInArrow(extract_prefixes, schema), expands=True)
    may_link = bool_or("leads") & (
        F.min(xxhash64("component")) < F.max(xxhash64("component"))
    )
    group_ids = _per_group(
        entries, "shingle", circle=when(may_link, F.min(xxhash64("line_id")))
    )
    candidate_groups = lookup_join(
        entries, group_ids.dropna(), ["shingle"], counts="n"
    ).groupBy("circle", *lines.columns)
    return store(candidate_groups.agg(bool_or("leads").alias("leads")))


def _flag_outside_largest_component(members: DataFrame) -> DataFrame:
    """Keep groups with multiple components and flag the members ``outside`` the largest one by weight."""
    weights = members.groupBy("circle", "component").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = weights.groupBy("circle").agg(
        F.max(struct("weight", "component"))["component"].alias("heaviest"),
        (F.sum("weight") - F.max("weight")).alias("outside_weight"),
    )
    is_outside = (col("component") != col("heaviest")).alias("outside")
    joined = lookup_join(
        members, store(group_stats.where(col("outside_weight") > 0)), ["circle"]
    )
    return joined.select(
        "circle",
        "line_id",
        "weight",
        "component",
        "leads",
        is_outside,
        "outside_weight",
    )


def _build_comparison_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a group where either line has ``leads`` set and either is ``outside``.

    These pairs form two grids of chunks: lines with both flags against all lines, and lines with only ``leads``
    against lines with only ``outside``.
    """
    stack_expr = "stack(4, 0, 0, leads AND outside, 0, 1, true, 1, 0, leads AND NOT outside, 1, 1, outside AND NOT leads)"
    grid_members = members.selectExpr(
        "circle", "line_id", "weight", f"{stack_expr} AS (grid, axis, belongs)"
    ).where("belongs")
    chunks = array(
        *(ceil(F.sum(when(col("axis") == axis, col("weight")))) for axis in (0, 1))
    )
    grids = store(
        grid_members.groupBy("circle", "grid")
        .agg(chunks.alias("chunks"))
        .where("chunks[0] * chunks[1] > 0")
    )
    chunk_id = _assign_chunk(F.expr("chunks[axis]"))
    partner_chunk_ids = F.expr("sequence(0, chunks[1 - axis] - 1)")
    return (
        lookup_join(grid_members, grids, ["circle", "grid"])
        .select("*", chunk_id.alias("own"), explode(partner_chunk_ids).alias("partner"))
        .selectExpr(
            "circle",
            "line_id",
            "if(axis = 0, array(grid, own, partner), array(grid, partner, own)) AS tile",
        )
        .distinct()
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    verify_pairs = partial(
        link_tiles,
        shingle_chars=similarity.shingle_chars,
        threshold=similarity.threshold,
    )
    tiles_with_text = tiles.join(texts, "line_id").select(
        xxhash64("circle", "tile").alias("tile"), "line_id", "line"
    )
    return (
        spread(tiles_with_text, ["tile"])
        .sortWithinPartitions("tile")
        .mapInArrow(verify_pairs, "left binary, right binary")
    )


def _per_group(rows: DataFrame, key: str, **figures: Column) -> DataFrame:
    """Aggregate ``figures`` by ``key`` and store them with a row count ``n``, used to salt hot keys in later joins."""
    aggregates = (expr.alias(name) for name, expr in figures.items())
    return store(rows.groupBy(key).agg(F.count("*").alias("n"), *aggregates))


def _with_component(lines: DataFrame, components: DataFrame) -> DataFrame:
    joined = lines.join(components, col("line_id") == col("node"), "left")
    return joined.withColumn("component", coalesce("component", "line_id"))


def _assign_chunk(chunks: Column) -> Column:
    return pmod(xxhash64("line_id"), chunks)
