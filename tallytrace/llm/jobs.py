"""Predefined corpus jobs. Each runs one operator on full Parquet tables in a data directory, usually ``documents``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, when

from tallytrace.distributed.scratch import new_scratch_path
from tallytrace.llm.alignment import TokenAligner
from tallytrace.llm.byte_bpe import BytePairCodec
from tallytrace.llm.documents import store, resolve_tokenizer_path
from tallytrace.llm.embedding_dedup import find_near_duplicate_vectors
from tallytrace.llm.exact_dedup import ExactDeduplicator
from tallytrace.llm.lexical_search import InvertedIndex
from tallytrace.llm.line_dedup import remove_similar_lines
from tallytrace.llm.mixing import assign_cyclic_weights, plan_mix
from tallytrace.llm.pseudo_likelihood import MaskedModel
from tallytrace.llm.quality_classifier import QualityClassifier
from tallytrace.llm.quality_rules import check_documents, with_host_verdicts
from tallytrace.llm.simhash import find_near_duplicate_groups
from tallytrace.llm.token_counts import count_tokens
from tallytrace.llm.token_files import read_token_files, write_token_files

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MERGE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
TOKEN_LIMIT = 512

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a quality classifier trained on two thirds of the labels; the rest are ``held_out``."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_documents(spark, data_dir)
    classifier = QualityClassifier.train(
        documents, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    )
    return classifier.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and compute each document's pseudo-likelihood."""
    documents = read_documents(spark, data_dir)
    return MaskedModel.train(documents).score(documents, ["doc_id"])


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules for each document, combining document-level and source-level results."""
    checked_df = store(
        check_documents(
            read_documents(spark, data_dir).select("doc_id", "source", "text")
        ).drop("text")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdict_cols = ("base_failed", "kept", "rule_failed", "host_failure_rate")
    return with_host_verdicts(checked_df).select("doc_id", *count_cols, *verdict_cols)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write Huffman-coded token files, then read them back to return each document's offset and checksum."""
    tokens_dir = f"{output_dir}/tokens" if output_dir else new_scratch_path(spark)
    write_token_files(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        tokens_dir,
        END_ID,
    )
    return read_token_files(spark, tokens_dir).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return remove_similar_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed the token limit."""
    counts_df = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded bytes."""
    return encode_documents(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def encode_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's packed ``ids``, token count, and SHA-256 digests of the ids and decoded bytes."""
    codec = BytePairCodec(resolve_tokenizer_path(MERGE_RANKS, tokenizer_dir))
    ids = col("coded.ids")
    return documents.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        (length(ids) / 4).cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        ids.alias("ids"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group documents with identical text. Later runs with the same ``output_dir`` process only new files."""
    state_dir = (
        f"{output_dir}/exact_duplicates" if output_dir else new_scratch_path(spark)
    )
    deduplicator = ExactDeduplicator(spark, f"{data_dir}/documents.parquet", state_dir)
    deduplicator.catch_up()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return deduplicator.groups().select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicate_groups(read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a weighted mix of the sources and return the number of words each document contributes."""
    documents = read_documents(spark, data_dir)
    plan_df = plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        [MIX_BUDGET],
        MAX_REPEATS,
    )
    target = col("targets")[0]
    sampled_words = col("copies")[0] * col("size")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        target.alias("target"),
        sampled_words.alias("taken"),
        "source",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors in the ``embeddings`` table that share a label and have high cosine similarity."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and measure the corpus frequency of its aligned id pairs."""
    aligner = TokenAligner(
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    count_cols = ("n_a", "n_b", "n_groups")
    aligned_df = aligner.align(
        read_documents(spark, data_dir).select("doc_id", "text"),
        [*count_cols, "groups", "links"],
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned_df = store(aligned_df.select("doc_id", *count_cols, digest, "links"))
    support_df = aligner.with_support(aligned_df, aligner.link_counts(aligned_df))
    return support_df.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each item in the ``benchmark`` table."""
    index = InvertedIndex.build(read_documents(spark, data_dir))
    return index.search(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
