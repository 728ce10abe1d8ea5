"""A compact file format for token ids, using one canonical Huffman code and independently decodable blocks.

A folder holds three Parquet tables:

- ``blocks``: documents in ascending ``doc_id`` order, one file per ``shard``. Each row holds a block's ``doc_ids``,
  their ``sizes`` in tokens, the encoded ``payload``, and ``checkpoints``: the bit offset of each document's
  first token and of every 128th after it. ``offset`` is the number of preceding tokens in the shard.
- ``code``: the code length in ``bits`` of each ``id`` that occurs, which determines the canonical code.
- ``shards``: the ``start`` offset of each shard in the full token stream. This table is written last.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from tallytrace.distributed.ordering import sort_evenly
from tallytrace.distributed.scratch import release, scratch_scope
from tallytrace.llm.documents import Kernel, apply_text_kernel, store
from tallytrace.llm.kernels.huffman import (
    Codebook,
    checkpoint_bounds,
    compute_code_lengths,
)
from tallytrace.llm.kernels.pieces import BATCH_BYTES, LibraryTokenizer
from tallytrace.llm.kernels.ragged import (
    iter_balanced_ranges,
    to_binary_array,
    split_into_blocks,
    sizes_to_bounds,
    flatten_binary_array,
    flatten_list_array,
    to_list_array,
)

MAX_CODE_BITS = 20
PAYLOAD_BYTES = 1 << 19

_BLOCKS_SCHEMA = """
    shard long, offset long, n_tokens long, doc_ids array<long>, sizes array<long>, checkpoints array<long>,
    payload binary
"""


def write_token_files(
    documents: DataFrame,
    tokenizer_file: Path,
    folder: str,
    end_id: int,
    max_bits: int = MAX_CODE_BITS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder``.

    The Huffman code is optimal for the corpus token counts, with code lengths limited to ``max_bits``. Texts are
    encoded before the shuffle, so only compressed bytes are sorted. A null text is treated as empty. Every row is
    written, with null ids last and duplicate ids ordered by payload hash. Other columns are ignored. Long texts
    are tokenized in chunks and written without truncation. Empty input produces files that read back as no rows.
    """
    spark = documents.sparkSession
    load_tokenizer = partial(
        LibraryTokenizer, tokenizer_file.suffix, tokenizer_file.read_bytes()
    )
    id_type = load_tokenizer().id_type
    with scratch_scope():
        ids = apply_text_kernel(
            "text",
            "binary",
            partial(_make_tokenizer_kernel, load_tokenizer, end_id),
            BATCH_BYTES,
        )
        tokens = store(documents.select(col("doc_id").cast("long"), ids.alias("ids")))
        counts = tokens.select("ids").mapInArrow(
            partial(_count_ids, id_type), "id long, n long"
        )
        counts = counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
        code = pa.table(
            {
                "id": counts["id"],
                "bits": compute_code_lengths(counts["n"].to_numpy(), max_bits),
            }
        )
        spark.createDataFrame(code).coalesce(1).write.parquet(f"{folder}/code")

        encoded_ids = apply_text_kernel(
            "ids",
            "size long, checkpoints array<long>, payload binary",
            partial(_make_encoder_kernel, code, id_type),
        )
        encoded = store(
            tokens.select("doc_id", encoded_ids.alias("coded")).select(
                "doc_id", "coded.*"
            )
        )
        release(tokens)
        ordered = sort_evenly(encoded, [asc_nulls_last("doc_id"), xxhash64("payload")])
        blocks = ordered.withColumn("shard", spark_partition_id()).mapInArrow(
            partial(_pack_blocks, PAYLOAD_BYTES), _BLOCKS_SCHEMA
        )
        blocks.write.parquet(f"{folder}/blocks")

    shard_sizes = (
        _read_blocks(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("shard")
    )
    shards = pa.table(
        {
            "shard": shard_sizes["shard"],
            "start": sizes_to_bounds(shard_sizes["n"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(shards).coalesce(1).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, and ``ids`` as little-endian 32-bit integers."""
    code = spark.read.schema("id long, bits long").parquet(f"{folder}/code").toArrow()
    starts = dict(
        spark.read.schema("shard long, start long")
        .parquet(f"{folder}/shards")
        .collect()
    )
    return _read_blocks(spark, folder).mapInArrow(
        partial(_unpack_blocks, code, starts), "doc_id long, start long, ids binary"
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")


def _make_tokenizer_kernel(load: Callable[[], LibraryTokenizer], end_id: int) -> Kernel:
    tokenizer = load()

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, bounds = flatten_binary_array(tokenizer.encode(texts), tokenizer.id_type)
        return to_binary_array(
            np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )

    return tokenize


def _count_ids(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for block in split_into_blocks(batch["ids"], 2 << 20):
            block_counts = np.bincount(
                flatten_binary_array(block, id_type)[0], minlength=len(counts)
            )
            counts = block_counts + np.pad(counts, (0, len(block_counts) - len(counts)))
    yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _make_encoder_kernel(code: pa.Table, id_type: np.dtype) -> Kernel:
    codebook = Codebook(code["id"].to_numpy(), code["bits"].to_numpy())

    def encode(rows: pa.Array) -> pa.Array:
        ids, bounds = flatten_binary_array(rows, id_type)
        payload, byte_bounds, checkpoints = codebook.encode(ids, bounds)
        sizes = np.diff(bounds).astype(np.int64)
        list_bounds = checkpoint_bounds(sizes)
        relative_checkpoints = to_list_array(
            checkpoints - np.repeat(byte_bounds[:-1] * 8, np.diff(list_bounds)),
            list_bounds,
        )
        columns = [
            pa.array(sizes),
            relative_checkpoints,
            to_binary_array(payload, byte_bounds),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "checkpoints", "payload"])

    return encode


def _pack_blocks(
    payload_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        for start, stop in iter_balanced_ranges(
            flatten_binary_array(batch["payload"])[1], payload_bytes
        ):
            rows = batch[start:stop]
            payload, byte_bounds = flatten_binary_array(rows["payload"])
            checkpoints, list_bounds = flatten_list_array(rows["checkpoints"])
            checkpoints = checkpoints + np.repeat(
                byte_bounds[:-1].astype(np.int64) * 8, np.diff(list_bounds)
            )
            list_columns = {
                "doc_ids": rows["doc_id"],
                "sizes": rows["size"],
                "checkpoints": checkpoints,
            }
            n_tokens = int(rows["size"].to_numpy().sum())
            yield pa.record_batch(
                {
                    "shard": rows["shard"][:1].cast(pa.int64()),
                    "offset": [offset],
                    "n_tokens": [n_tokens],
                }
                | {
                    name: to_list_array(values, np.array([0, len(values)]))
                    for name, values in list_columns.items()
                }
                | {"payload": [payload.tobytes()]}
            )
            offset += n_tokens


def _unpack_blocks(
    code: pa.Table, starts: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codebook = Codebook(code["id"].to_numpy(), code["bits"].to_numpy())
    for block in (block for batch in batches for block in batch.to_struct_array()):
        bounds = sizes_to_bounds(block["sizes"].values.to_numpy())
        payload = np.frombuffer(block["payload"].as_buffer(), np.uint8)
        ids = codebook.decode(
            payload, block["checkpoints"].values.to_numpy(), bounds
        ).astype("<u4")
        doc_starts = (
            starts[block["shard"].as_py()] + block["offset"].as_py() + bounds[:-1]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"].values,
                "start": doc_starts,
                "ids": to_binary_array(ids, bounds),
            }
        )
