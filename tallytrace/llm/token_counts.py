"""Count tokens inside the Python worker, returning one count per text to avoid transferring the tokens."""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tallytrace.llm.documents import apply_text_kernel, text_bytes
from tallytrace.llm.kernels.pieces import BATCH_BYTES, LibraryTokenizer


def count_tokens(
    documents: DataFrame, tokenizer_file: Path, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, as counted by the library for a ``.json`` or ``.model`` tokenizer.

    Texts are encoded in batches of roughly equal size, up to ``batch_bytes``. With a byte-level tokenizer, a
    longer text is split at safe boundaries across several batches. No special tokens are added, and nothing
    is truncated or padded. Rows are counted independently, and a null text is treated as empty. Existing
    columns with these names are overwritten. Empty input produces empty output. The tokenizer file is read
    on the driver and shipped with the tasks.
    """
    load_tokenizer = partial(
        LibraryTokenizer,
        tokenizer_file.suffix,
        tokenizer_file.read_bytes(),
        batch_bytes,
    )
    n_tokens = apply_text_kernel(
        "text", "long", lambda: load_tokenizer().count, batch_bytes
    )
    return documents.withColumns(
        {"n_bytes": length(text_bytes()).cast("long"), "n_tokens": n_tokens}
    )
