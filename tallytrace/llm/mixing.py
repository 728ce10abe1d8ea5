"""Mix sources to target weights by hash-based sampling, using histograms to find thresholds without a global sort."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
)

from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.ordering import with_row_index
from tallytrace.distributed.scratch import scratch_scope
from tallytrace.functions.draws import random_sort_key
from tallytrace.llm.documents import (
    document_key,
    pack_documents,
    apply_text_kernel,
    store,
    unpack_documents,
)
from tallytrace.llm.kernels.words import count_words

BUCKET_BITS = 10
_SAMPLING_HASH_BITS = 60


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = with_row_index(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("position") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_repeats: int,
    seed: int = 42,
) -> DataFrame:
    """Add word counts ``size`` and ``source_size``, and arrays ``targets`` and ``copies`` with one entry per budget.

    A budget is a multiple of the total word count. It is allocated to sources by weight, capped at
    ``max_repeats`` times each source's size, and any excess is redistributed. A document gets one copy per full
    pass over its source that fits in the target, plus one if its hash is below the source's threshold. The
    result is within half a document of the target, and a smaller budget's mix is a subset of every larger one.

    Null is a valid source, and sources without a positive weight get no copies. Null text has size 0. Rows with
    the same id and text are counted separately and get the same number of copies. Existing columns with the
    output names are overwritten. Documents are never truncated, and empty input produces empty output.
    """
    sampling_hash = shiftrightunsigned(
        random_sort_key(seed, "mix", document_key()), 64 - _SAMPLING_HASH_BITS
    )
    rows = pack_documents(
        documents,
        key=struct("source"),
        draw=sampling_hash,
        size=apply_text_kernel("text", "long", lambda: count_words),
    )
    with scratch_scope() as keep:
        sizes = store(rows.drop("row"))
        quotas = store(_compute_quotas(sizes, weights, budgets, max_repeats))
        allocations = quotas.join(
            _find_sampling_thresholds(sizes, quotas), ["key", "budget"], "left"
        ).fillna({"threshold": 0})
        plan_entry = struct("budget", "target", "passes", "threshold")
        plan = keep(
            store(
                allocations.groupBy("key", "source_size").agg(
                    sort_array(collect_list(plan_entry)).alias("plan")
                )
            )
        )

    copies = transform(
        "plan",
        lambda entry: (
            entry["passes"] + (col("draw") < entry["threshold"]).cast("int")
        ),
    )
    sizes = {name: col(name) for name in ("size", "source_size")}
    return unpack_documents(
        lookup_join(rows, plan, ["key"]),
        **sizes,
        targets=col("plan.target"),
        copies=copies,
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_repeats: int,
    seed: int = 42,
) -> DataFrame:
    """Return the mixed dataset with the input schema, repeating each document as many times as ``plan_mix`` assigns."""
    rows = pack_documents(
        documents, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    planned = plan_mix(rows, weights, [budget], max_repeats, seed)
    return unpack_documents(
        planned.select("row", explode(array_repeat(lit(0), col("copies")[0])))
    )


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the ``target`` word count, full ``passes`` and remainder (``missing``) per source and budget."""
    source_weights = weights.groupBy(struct("source").alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources = (
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    sources = store(
        sources.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = max_repeats * col("source_size")
    targets = [
        least(
            cap,
            col("weight") * _solve_words_per_weight(sources, cap, budget * total_words),
        )
        for budget in budgets
    ]

    target_words = F.round("target").cast("long")
    words_per_pass = greatest("source_size", lit(1))
    return sources.select(
        "key", "source_size", posexplode(array(*targets)).alias("budget", "target")
    ).withColumns(
        {
            "passes": (
                (target_words - target_words % words_per_pass) / words_per_pass
            ).cast("int"),
            "missing": target_words % words_per_pass,
        }
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, word_budget: float
) -> float:
    """Find the words per unit of weight by water-filling: sources below ``cap`` share the remaining budget."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (word_budget - (capped_words or 0)) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level


def _find_sampling_thresholds(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash threshold, per source and budget, below which documents total closest to ``missing`` words.

    Each iteration builds a word count histogram over the next ``BUCKET_BITS`` hash bits and keeps only the bucket
    where the cumulative sum reaches that total. A search ends when the bucket contains a single distinct hash.
    """
    candidates = sizes.where(col("size") > 0)
    threshold_dfs = []
    pending = quotas.where(col("missing") > 0).select(
        "key", "budget", "missing", lit(0).alias("prefix")
    )
    cumulative_window = Window.partitionBy("key", "prefix").orderBy("bucket")
    for shift in range(_SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = shiftright("draw", shift)
        boundary_buckets = store(
            candidates.groupBy("key", bucket.alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn("prefix", shiftright("bucket", BUCKET_BITS))
            .withColumn("before", F.sum("words").over(cumulative_window) - col("words"))
            .join(pending, ["key", "prefix"])
            .withColumn("missing", col("missing") - col("before"))
            .where(col("missing").between(1, col("words")))
        )
        has_single_hash = col("lowest") == col("highest")
        threshold = col("lowest") + (2 * col("missing") >= col("words")).cast("long")
        threshold_dfs.append(
            boundary_buckets.where(has_single_hash).select(
                "key", "budget", threshold.alias("threshold")
            )
        )
        pending = boundary_buckets.where(~has_single_hash).select(
            "key", "budget", "missing", col("bucket").alias("prefix")
        )
        if pending.isEmpty():
            break
        candidates = store(
            candidates.withColumn("prefix", bucket)
            .join(pending, ["key", "prefix"], "left_semi")
            .drop("prefix")
        )
    return reduce(DataFrame.union, threshold_dfs)
