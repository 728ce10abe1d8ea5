"""Data profiling for raw ledger files, before cleaning and graph construction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.ordering import top_n_per_group, with_running_totals
from tallytrace.distributed.scratch import materialize
from tallytrace.functions.parsing import blank_to_null, parse_amount
from tallytrace.schema import LINE_AMOUNT, TOTAL_ROW

# Raw columns used to build the graph.
KEY_COLUMNS = (
    "kreditor",
    "sachkonto",
    "buchungsschluessel",
    "soll_haben_kennz",
    "betrag_hauswaehr",
    "betrag",
    "belegnummer",
    "belegposition",
    "transaktionsart",
    "erfassungsuhrzeit",
    "label",
)

# Fields that an explanation file can flag as altered, and the flag value.
ALTERABLE_FIELDS = (
    "betrag",
    "betrag_hauswaehr",
    "kreditor",
    "material",
    "menge",
    "sachkonto",
)
ALTERED_MARKER = "X"

# Row numbers to read from the transposed column dictionary.
_DICTIONARY_ROWS = {"german": 1, "english": 2, "marker": 3}


def column_dictionary(column_info: DataFrame) -> DataFrame:
    """Reshape the transposed dictionary to one row per source column: German name, English name and role."""
    aggs = (
        F.max(when(col("row_no") == no, col("cells"))).alias(name)
        for name, no in _DICTIONARY_ROWS.items()
    )
    marker = get("marker", "idx")
    role = when(marker.isin("-1", "-1.0"), "METADATA").when(
        marker.isin("1", "1.0"), "Categorical"
    )
    return (
        column_info.agg(*aggs)
        .select(posexplode("german").alias("idx", "german"), "english", "marker")
        .select(
            "idx",
            "german",
            get("english", "idx").alias("english"),
            role.otherwise("Numerical").alias("role"),
        )
    )


def file_profile(raw: DataFrame, n_samples: int = 5) -> DataFrame:
    """Profile each file with exact row counts, distinct counts and amount statistics, plus sample entry times."""
    entry_time = blank_to_null("erfassungsuhrzeit")
    distinct_columns = {
        "n_vendors": "kreditor",
        "n_accounts": "sachkonto",
        "n_documents": "belegnummer",
        "n_times": "erfassungsuhrzeit",
    }
    counts = raw.groupBy("source_file").agg(
        count("*").alias("n_rows"),
        *(
            count_distinct(blank_to_null(column)).alias(name)
            for name, column in distinct_columns.items()
        ),
        count_if(entry_time.isNull()).alias("n_null_times"),
    )
    first_times = sort_array(collect_list(struct("rank", "erfassungsuhrzeit")))[
        "erfassungsuhrzeit"
    ]
    samples = (
        top_n_per_group(
            raw.where(entry_time.isNotNull()), ["source_file"], ["row_id"], n_samples
        )
        .groupBy("source_file")
        .agg(first_times.alias("time_samples"))
    )
    return (
        counts.join(samples, "source_file", "left")
        .withColumn("time_samples", coalesce("time_samples", array()))
        .join(amount_statistics(raw), "source_file", "left")
    )


def amount_statistics(raw: DataFrame) -> DataFrame:
    """Compute the min, max, mean and exact median amount for each file with at least one parseable amount."""
    median = (col("lower_median") + col("upper_median")).cast("double") / 2
    return _exact_statistics(_parse_amounts(raw)).select(
        "source_file",
        "min_amount",
        "max_amount",
        "mean_amount",
        median.alias("median_amount"),
    )


def preview(raw: DataFrame, n_lines: int = 5) -> DataFrame:
    """Return the first ``n_lines`` raw lines of each file, selecting whichever ``KEY_COLUMNS`` are present.

    Row ids are ranked first to find a cutoff per file, so only rows up to the cutoff are sorted with all columns.
    """
    keyed = raw.withColumn("_file", xxhash64("source_file"))
    first_ids = top_n_per_group(
        raw.select("source_file", "row_id"), ["source_file"], ["row_id"], n_lines
    )
    cutoffs = first_ids.groupBy(xxhash64("source_file").alias("_file")).agg(
        F.max("row_id").alias("_last")
    )
    candidates = lookup_join(keyed, materialize(cutoffs), ["_file"]).where(
        "row_id IS NULL OR row_id <= _last"
    )
    first_lines = top_n_per_group(
        candidates, ["source_file"], ["row_id"], n_lines, "line_no"
    )
    return first_lines.select(
        "source_file", "line_no", *(name for name in KEY_COLUMNS if name in raw.columns)
    )


def value_distribution(raw: DataFrame) -> DataFrame:
    """Count lines per label and per transaction type, with each count as a percentage of the file's lines."""
    counts = (
        raw.select(
            "source_file", "label", col("transaktionsart").alias("transaction_type")
        )
        .unpivot("source_file", ["label", "transaction_type"], "field", "value")
        .where(col("value") != "")
        .groupBy("source_file", "field", "value")
        .agg(count("*").alias("n"))
    )
    with_totals = lookup_join(
        counts, raw.groupBy("source_file").count(), ["source_file"]
    )
    return with_totals.withColumn("pct", 100.0 * col("n") / col("count")).drop("count")


def top_vendors(raw: DataFrame, n_vendors: int = 5) -> DataFrame:
    """Return the top ``n_vendors`` vendors by line count for each file."""
    counts = (
        raw.where(col("kreditor") != "")
        .groupBy("source_file", col("kreditor").alias("vendor_id"))
        .agg(count("*").alias("n_lines"))
    )
    ranked = top_n_per_group(
        counts, ["source_file"], [desc("n_lines"), "vendor_id"], n_vendors
    )
    return ranked.select("source_file", "rank", "vendor_id", "n_lines")


def explanation_summary(explanations: DataFrame) -> DataFrame:
    """Count manipulated lines per explanation file and fraud type, and list the altered fields."""
    altered = (
        when(bool_or(col(field) == ALTERED_MARKER), field) for field in ALTERABLE_FIELDS
    )
    label_counts = (
        explanations.where(col("label") != "")
        .groupBy("expls_file", "label")
        .agg(
            count("*").alias("n_lines"),
            array_compact(array(*altered)).alias("altered_fields"),
        )
    )
    totals = explanations.groupBy("expls_file").agg(count("*").alias("file_total"))
    summary = lookup_join(label_counts, totals, ["expls_file"])
    return summary.select(
        "expls_file", "label", "n_lines", "file_total", "altered_fields"
    )


def approx_cardinality(raw: DataFrame, relative_error: float = 0.015) -> DataFrame:
    """Estimate distinct counts of vendors, accounts and document numbers with HyperLogLog++."""
    columns = {
        "n_vendors": "kreditor",
        "n_accounts": "sachkonto",
        "n_document_numbers": "belegnummer",
    }
    estimates = (
        approx_count_distinct(blank_to_null(c), relative_error).alias(name)
        for name, c in columns.items()
    )
    return _per_file_and_overall(raw, count("*").alias("n_rows"), *estimates)


def approx_amount_median(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the exact amount count and range, and a median with relative rank error of at most 1/``accuracy``."""
    amounts = _parse_amounts(raw)
    summary = materialize(
        _per_file_and_overall(
            amounts,
            count("amount").alias("n_amounts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            percentile_approx(col("amount").cast("double"), 0.5, accuracy).alias(
                "estimate"
            ),
        )
    )
    median = col("estimate").try_cast(LINE_AMOUNT)
    # The sketch stores doubles, which can lose cent precision from 1e13 up, so fall back to the exact median.
    imprecise_files = summary.where(F.abs("estimate") >= 1e13).select("source_file")
    if not imprecise_files.isEmpty():
        groups = amounts.withColumn(
            "source_file", explode(array("source_file", lit(TOTAL_ROW)))
        )
        exact_stats = _exact_statistics(
            lookup_join(groups, imprecise_files, ["source_file"], "left_semi")
        )
        summary = summary.join(
            exact_stats.select("source_file", "lower_median"), "source_file", "left"
        )
        median = coalesce("lower_median", median)
    return summary.select(
        "source_file",
        "n_amounts",
        "min_amount",
        "max_amount",
        median.alias("median_amount"),
    )


def _parse_amounts(raw: DataFrame) -> DataFrame:
    return raw.select(
        "source_file", parse_amount(col("betrag_hauswaehr")).alias("amount")
    )


def _exact_statistics(amounts: DataFrame) -> DataFrame:
    """Compute exact statistics via cumulative counts, as Spark's ``median`` buffers a file's values in one task."""
    amount = col("amount")
    n = col("n")
    running_count = col("seen")
    frequencies = (
        amounts.groupBy("source_file", "amount")
        .agg(count("amount").alias("n"))
        .where(n > 0)
    )
    cumulative = with_running_totals(
        frequencies, ["source_file"], ["amount"], {"seen": "n"}
    )
    total_count = col("seen_overall")
    return cumulative.groupBy("source_file").agg(
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        (F.sum(amount * n).cast("double") / F.sum(n)).alias("mean_amount"),
        F.min(when(2 * running_count >= total_count, amount)).alias("lower_median"),
        F.min(when(2 * running_count > total_count, amount)).alias("upper_median"),
    )


def _per_file_and_overall(df: DataFrame, *aggregates: Column) -> DataFrame:
    overall = df.agg(lit(TOTAL_ROW).alias("source_file"), *aggregates)
    return df.groupBy("source_file").agg(*aggregates).unionByName(overall)
