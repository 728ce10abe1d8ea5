"""Pipeline that turns raw documents into training token ids: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including extra columns with any name. Each stage handles nulls, ties and duplicate rows
like its underlying operator, never truncates long texts, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallytrace.distributed.scratch import release, scratch_scope
from tallytrace.llm.documents import (
    WORD_PATTERN,
    pack_documents,
    store,
    unpack_documents,
)
from tallytrace.llm.jobs import (
    MAX_REPEATS,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    encode_documents,
    read_documents,
)
from tallytrace.llm.line_dedup import remove_similar_lines
from tallytrace.llm.mixing import assign_cyclic_weights, mix_sources
from tallytrace.llm.quality_rules import Rules, drop_rejected
from tallytrace.llm.simhash import drop_near_duplicates

MIN_RETENTION_RATIO = 0.2


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_rejected(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line from each group of near-duplicate lines, and update ``n_chars``.

    A document that loses lines is dropped if it falls below the minimum word count or retains less than
    ``MIN_RETENTION_RATIO`` of its characters. It was a near duplicate that later stages could no longer detect.
    """
    deduped_df = remove_similar_lines(
        pack_documents(docs, doc_id=col("doc_id"), text=col("text"))
    )
    has_min_words = col("text").rlike(
        rf"\A(?:[\x20\x09-\x0D]*+{WORD_PATTERN}+){{{Rules().min_words}}}"
    )
    has_enough_text = has_min_words & (
        length("text") >= MIN_RETENTION_RATIO * length("row.text")
    )
    retained_df = deduped_df.where((col("n_removed_lines") == 0) | has_enough_text)
    return unpack_documents(
        retained_df, text=col("text"), n_chars=length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; upsampling produces duplicate rows."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row of the mixed corpus and add digests for round-trip verification."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as keep:
            result = keep(store(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs
