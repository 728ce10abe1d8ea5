"""Fixtures that exercise large-corpus code paths on small corpora."""

import pytest

from tallytrace.llm import (
    alignment,
    components,
    lexical_search,
    line_dedup,
    mixing,
    sieve,
    simhash,
    token_files,
    vector_graph,
)
from tallytrace.session import session_settings


@pytest.fixture
def tiny_pieces(spark, monkeypatch):
    """Disable auto-broadcast joins and reduce Arrow batch, block, cell, chunk and filter sizes."""
    for module, name, size in [
        (alignment, "ENCODING_BYTES", 3000),
        (alignment, "ALIGNING_BYTES", 200),
        (components, "UNION_BYTES", 2000),
        (lexical_search, "SEGMENT_BYTES", 3000),
        (lexical_search, "QUERIES_PER_BLOCK", 4),
        (line_dedup, "ENTRIES_PER_SHARD", 500),
        (line_dedup, "LINES_PER_CHUNK", 4),
        (mixing, "BUCKET_BITS", 5),
        (sieve, "FILTER_WORDS", 2),
        (simhash, "USUAL_CELL_VARIANTS", 20_000),
        (simhash, "MAX_CELL_VARIANTS", 40_000),
        (token_files, "PAYLOAD_BYTES", 300),
        (vector_graph, "POINTS_PER_SHARD", 150),
        (vector_graph, "VISITORS_PER_TASK", 100),
    ]:
        monkeypatch.setattr(module, name, size)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with session_settings(spark, settings):
        yield
