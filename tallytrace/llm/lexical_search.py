"""Exact BM25 search over a document-partitioned inverted index.

Each task indexes the texts it reads, so no text is shuffled, and even the most frequent term has no more postings
per row than its segment has documents. A search shuffles only the postings of its query terms.
"""

import re
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tallytrace.distributed import filesystem
from tallytrace.distributed.joins import lookup_join, spread
from tallytrace.distributed.ordering import top_n_per_group, with_row_index
from tallytrace.functions.keys import block_start
from tallytrace.llm.documents import store, text_bytes
from tallytrace.llm.kernels.postings import (
    POSTINGS_SCHEMA,
    DOC_LIST_TERM,
    Bm25,
    invert,
    rank_segment,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SEGMENT_BYTES = 24 << 20
QUERIES_PER_BLOCK = 1024

_PART_NAME = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)


@dataclass(frozen=True)
class InvertedIndex:
    """An index with one ``postings`` row per segment and term. It can be saved to and restored from Parquet.

    A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame) -> Self:
        """Index the full ``text`` of each row by ``doc_id``; other columns are ignored.

        Duplicate rows are indexed as separate documents. Documents with no terms, such as null or empty text,
        never match and are excluded from corpus statistics. A very long text closes the current segment.
        """
        return cls(store(_build_postings(documents)))

    def search(
        self, items: DataFrame, limit: int = 10, scoring: Bm25 = Bm25()
    ) -> DataFrame:
        """Return the ``rank``, ``doc_id`` and ``score`` of the top ``limit`` documents for each ``item_id``.

        Only positive scores are returned, and ties are broken by ``doc_id``, nulls last. A term counts once per
        occurrence in the item's ``text``. Item rows are deduplicated, distinct texts with the same id form one
        query, and null is a valid id. An item returns no rows if none of its terms is indexed or the index is empty.

        IDF weights are computed over the whole corpus. Documents are ranked per segment and query block, and the
        top results are then merged across segments.
        """
        if limit < 1:
            raise ValueError(f"limit must be positive, got {limit}")
        texts = items.select(struct("item_id").alias("item"), "text").distinct()
        queries = with_row_index(texts.select("item").distinct(), ["item"], "query")
        query_terms = store(_group_query_terms(texts.join(queries, "item")))
        postings = store(
            lookup_join(
                self.postings,
                query_terms.select("term").distinct(),
                ["term"],
                "left_semi",
            )
        )

        is_doc_list = col("term") == lit(DOC_LIST_TERM)
        totals = (
            postings.where(is_doc_list)
            .agg(F.sum("n_documents"), F.sum("n_occurrences"))
            .first()
        )
        n_documents, n_terms = (total or 0 for total in totals)
        idf = floor(1000 * log((2 * n_documents + 2) / (2 * F.sum("n_documents") + 1)))
        weights = postings.groupBy("term").agg(
            when(is_doc_list, 0).otherwise(idf).alias("weight")
        )
        weighted_terms = query_terms.join(
            weights.where(is_doc_list | (col("weight") > 0)), "term"
        )

        rank = partial(
            rank_segment,
            limit=limit,
            scoring=scoring,
            n_documents=n_documents,
            n_terms=n_terms,
        )
        grouped_postings = spread(
            lookup_join(postings, weighted_terms, ["term"]), ["segment", "block"]
        ).groupBy("segment", "block")
        candidates = grouped_postings.applyInArrow(
            lambda rows: rank(rows), "query long, doc_id long, score long"
        )
        top_hits = top_n_per_group(
            candidates, ["query"], [desc("score"), asc_nulls_last("doc_id")], limit
        )
        return top_hits.join(queries, "query").select(
            "item.item_id", "rank", "doc_id", "score"
        )


@dataclass(frozen=True)
class IndexFolder:
    """An incremental index stored in ``folder`` as named parts, for example one per crawl.

    Corpus statistics are computed at search time from the opened parts, not stored in the postings. Adding a part
    therefore reads only its documents, and any subset of parts ranks exactly like an index built on their documents.
    """

    spark: SparkSession
    folder: str

    def parts(self) -> dict[str, str]:
        """Return the path of each completed part, keyed by name."""
        completed = sorted(filesystem.list_done_folders(self.spark, self.folder))
        return {
            entry.rpartition("-")[0]: f"{self.folder}/{entry}" for entry in completed
        }

    def add(self, name: str, documents: DataFrame) -> bool:
        """Index ``documents`` into a new part, following the rules of ``InvertedIndex.build``.

        Returns False without reading them if ``name`` already exists. A part is only visible once it is marked
        done, so an interrupted call is safe to retry.
        """
        if not _PART_NAME.fullmatch(name):
            raise ValueError(
                f"A part's name must match {_PART_NAME.pattern}, got {name!r}"
            )
        if name in self.parts():
            return False
        path = f"{self.folder}/{name}-{uuid4().hex}"
        segment = concat_ws("/", lit(name), "segment")
        _build_postings(documents).withColumn("segment", segment).write.parquet(path)
        filesystem.mark_done(self.spark, path)
        return True

    def open(self, *names: str) -> InvertedIndex:
        """Load an index from the named parts, or from all currently completed parts if none are given."""
        if not (parts := self.parts()):
            raise FileNotFoundError(
                f"No part of an index has been finished in {self.folder}"
            )
        if unknown := sorted(set(names) - set(parts)):
            raise FileNotFoundError(f"{self.folder} has no parts named {unknown}")
        paths = (
            filesystem.literal(parts[name]) for name in sorted(set(names or parts))
        )
        return InvertedIndex(self.spark.read.parquet(*paths))


def _build_postings(documents: DataFrame) -> DataFrame:
    id_columns = (
        monotonically_increasing_id().alias("row_no"),
        col("doc_id").cast("long"),
    )
    rows = documents.select(*id_columns, text_bytes().alias("text"))
    return rows.mapInArrow(
        partial(invert, segment_bytes=SEGMENT_BYTES), POSTINGS_SCHEMA
    )


def _group_query_terms(queries: DataFrame) -> DataFrame:
    """Collect the queries containing each ``term`` into ``asked``, per ``block``. All include ``DOC_LIST_TERM``."""
    terms = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(TERM_PATTERN), 0
    )
    return (
        queries.select(
            "query",
            explode(
                array_append(terms.cast("array<binary>"), lit(DOC_LIST_TERM))
            ).alias("term"),
        )
        .groupBy("query", "term")
        .agg(count("*").alias("repeats"))
        .groupBy(block_start(col("query"), QUERIES_PER_BLOCK).alias("block"), "term")
        .agg(collect_list(struct("query", "repeats")).alias("asked"))
    )
