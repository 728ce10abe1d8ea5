"""Sort keys for the stored tables, so that a batch reads only the key ranges it affects."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from tallytrace.functions.keys import block_start

BLOCK_KEY = ("source_file", "block")
UNDATED_BLOCK = 2**62

# IDs are prefixed with their run name, so keys that arrive together are clustered together.
BY_DOCUMENT = ("doc_id",)
BY_NODE = ("node_id",)
BY_RUN = ("source_file",)
BY_TIME = BLOCK_KEY


def time_block(epoch_seconds: Column, width: int) -> Column:
    """Return the start of the ``width``-second block containing ``epoch_seconds``.

    Nulls map to ``UNDATED_BLOCK``, which sorts after all other blocks.
    """
    return coalesce(block_start(epoch_seconds, width), lit(UNDATED_BLOCK))
