"""Parquet files sorted by key, so that lookups can skip files and pages that can't contain their keys.

A *layout* is a sequence of key columns, concatenated into the sort key column ``place``. Rows are stored once per
layout, ordered by sort key. A small sidecar index holds each file's min and max sort key, and a few in between.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    left,
    lit,
    posexplode,
    split,
)

from tallytrace.distributed import filesystem
from tallytrace.distributed.ordering import sort_evenly
from tallytrace.functions.keys import bisect_right

Layout = Sequence[str]

ROWS_PER_FILE = 1 << 20
ROWS_PER_PAGE = 1 << 10
MAX_FENCES = 1 << 16
# Spark evaluates all range predicates in one generated method, which the JVM won't JIT-compile if it is too large.
MAX_PUSHED_RANGES = 8

_INDEX_FILE = "_places.json"
_SORT_KEY_LENGTH = 128


def write_sorted(df: DataFrame, layouts: Sequence[Layout], output_dir: str) -> None:
    """Write ``df`` to a new ``output_dir``, with one sorted partition per layout, and index the files."""
    spark = df.sparkSession
    keyed_rows = df.select(
        "*", posexplode(array(*map(_sort_key, layouts))).alias("layout", "place")
    )
    options = {
        "maxRecordsPerFile": ROWS_PER_FILE,
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
    }
    sort_evenly(keyed_rows, ["layout", "place"]).write.options(**options).partitionBy(
        "layout"
    ).parquet(output_dir)

    written_keys = spark.read.schema("place binary, layout int").parquet(output_dir)
    # Index fewer keys per file as the file count grows, to keep the index small.
    chunk_id = expr(
        f"_metadata.row_index div {ROWS_PER_PAGE * max(len(written_keys.inputFiles()), 1)}"
    )
    min_max = array(F.hex(F.min("place")), F.hex(F.max("place")))
    index = [{} for _ in layouts]
    for layout, name, _, bounds in (
        written_keys.groupBy("layout", "_metadata.file_name", chunk_id)
        .agg(min_max)
        .collect()
    ):
        index[layout].setdefault(name, []).extend(bounds)
    filesystem.write_text(spark, f"{output_dir}/{_INDEX_FILE}", json.dumps(index))


def narrow_to(
    keys: DataFrame, folders: Sequence[str], layouts: Sequence[Layout], layout: Layout
) -> tuple[list[str], Column]:
    """Return the ``layout`` files in ``folders`` that may contain ``keys``, and a pushdown filter for page skipping.

    The indexed sort keys serve as bucket boundaries. Only the min and max lookup key of each bucket are collected.
    """
    layout_id, files = layouts.index(layout), {}
    for folder in folders:
        index = json.loads(
            filesystem.read_text(keys.sparkSession, f"{folder}/{_INDEX_FILE}")
        )
        files |= {
            f"{folder}/layout={layout_id}/{name}": bounds
            for name, bounds in index[layout_id].items()
        }
    bucket_bounds = sorted({bound for bounds in files.values() for bound in bounds})
    bucket_bounds = split(
        lit(",".join(bucket_bounds[:: 1 + len(bucket_bounds) // MAX_FENCES])), ","
    )

    sort_key = col("place")
    lookup_keys = keys.select(F.hex(_sort_key(layout)).alias("place"))
    lookup_keys = lookup_keys.withColumn(
        "slot", bisect_right(bucket_bounds, sort_key, MAX_FENCES)
    )
    ranges = sorted(
        lookup_keys.groupBy("slot")
        .agg(F.min(sort_key).alias("low"), F.max(sort_key).alias("high"))
        .collect()
    )

    def overlaps_any_range(bounds: list[str]) -> bool:
        first = bisect_left(ranges, min(bounds), key=lambda key_range: key_range.high)
        return first < len(ranges) and ranges[first].low <= max(bounds)

    # Too many range predicates slow down the scan, so merge the ranges that are closest together.
    widest_gaps = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1].slot - ranges[i].slot
    )[: MAX_PUSHED_RANGES - 1]
    groups = pairwise(sorted({0, *widest_gaps, len(ranges)}))
    predicate = " OR ".join(
        f"(place >= X'{ranges[i].low}' AND place <= X'{ranges[j - 1].high}')"
        for i, j in groups
    )
    return [path for path, bounds in files.items() if overlaps_any_range(bounds)], expr(
        predicate or "false"
    )


def _sort_key(layout: Layout) -> Column:
    return left(concat_ws(" ", *layout), lit(_SORT_KEY_LENGTH)).cast("binary")
