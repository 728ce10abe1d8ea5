"""Amount outlier detection against run, vendor and ledger account baselines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.joins import lookup_join
from tallytrace.functions.aggregates import money_mean
from tallytrace.schema import TOTAL_ROW

_BASELINE_COLUMNS = ("n", "mean_amount", "std_amount")


class Baselines(NamedTuple):
    """Baseline amount statistics per run (``runs``) and per vendor within each run (``vendors``)."""

    runs: DataFrame
    vendors: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, postings: DataFrame) -> "Baselines":
        """Compute baselines from complete runs."""
        return cls(run_baselines(documents), vendor_baselines(postings))

    @classmethod
    def from_moments(cls, partial_moments: DataFrame) -> "Baselines":
        """Merge the partial aggregates from ``compute_partial_moments`` into baselines for complete runs."""
        n = F.sum("n")
        sum_squares = F.sum("squares") + _weighted_squared_deviations(
            col("n"), col("total").cast("double") / col("n")
        )
        stddev = _safe_stddev(sqrt(try_divide(sum_squares, n - 1)), "least", "most")
        mean = (F.sum("total").cast("double") / n).alias("mean_amount")
        merged = partial_moments.groupBy("source_file", "vendor_id").agg(
            n.alias("n"), mean, stddev
        )
        return cls(
            merged.where("vendor_id IS NULL").drop("vendor_id"),
            merged.where("vendor_id IS NOT NULL"),
        )


def compute_partial_moments(
    documents: DataFrame, postings: DataFrame, partition_col: str
) -> DataFrame:
    """Compute partial aggregates per run, ``partition_col`` and vendor. A null ``vendor_id`` covers all documents."""
    weight = col("typed_edges")
    amount = col("total_amount")
    return (
        postings.where(weight > 0)
        .select("source_file", partition_col, "vendor_id", weight, amount)
        .union(
            documents.select("source_file", partition_col, lit(None), lit(1), amount)
        )
        .groupBy("source_file", partition_col, "vendor_id")
        .agg(
            F.sum(weight).alias("n"),
            F.sum(weight * amount).alias("total"),
            _weighted_squared_deviations(weight, amount).alias("squares"),
            F.min(amount).alias("least"),
            F.max(amount).alias("most"),
        )
    )


def run_baselines(documents: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation of document totals for each run."""
    return _aggregate_baselines(documents, ["source_file"], "total_amount")


def vendor_baselines(postings: DataFrame) -> DataFrame:
    """Compute baseline statistics for each vendor within a run, with one observation per typed vendor edge."""
    weight = col("typed_edges")
    amount = col("total_amount")
    n = F.sum(weight)
    mean = F.sum(weight * amount).cast("double") / n
    stddev = sqrt(try_divide(_weighted_squared_deviations(weight, amount), n - 1))
    by_vendor = postings.where(weight > 0).groupBy("source_file", "vendor_id")
    return by_vendor.agg(
        n.alias("n"),
        mean.alias("mean_amount"),
        _safe_stddev(stddev, "total_amount", "total_amount"),
    )


def amount_baselines(documents: DataFrame, postings: DataFrame) -> DataFrame:
    """Union the run and vendor baselines into one table, distinguished by ``scope``."""
    run_stats = run_baselines(documents).withColumns(
        {"scope": lit("run"), "vendor_id": lit(TOTAL_ROW)}
    )
    vendor_stats = vendor_baselines(postings).withColumn("scope", lit("vendor"))
    return run_stats.unionByName(vendor_stats).select(
        "scope", "source_file", "vendor_id", *_BASELINE_COLUMNS
    )


def with_run_zscore(documents: DataFrame, run_stats: DataFrame) -> DataFrame:
    """Add ``amount_global_zscore``, the z-score of each document's total within its run."""
    joined = lookup_join(documents, run_stats, ["source_file"])
    return joined.select(
        *documents.columns, _zscore("total_amount").alias("amount_global_zscore")
    )


def vendor_zscores(documents: DataFrame, vendor_stats: DataFrame) -> DataFrame:
    """Return ``amount_vendor_zscore`` and ``vendor_doc_count`` for documents with a non-null ``last_vendor``."""
    baselines = vendor_stats.withColumnRenamed("vendor_id", "last_vendor")
    vendor_docs = documents.select(
        "doc_id", "source_file", "last_vendor", "total_amount"
    ).dropna(subset="last_vendor")
    return lookup_join(vendor_docs, baselines, ["source_file", "last_vendor"]).select(
        "doc_id",
        _zscore("total_amount").alias("amount_vendor_zscore"),
        col("n").alias("vendor_doc_count"),
    )


def extreme_amounts(documents: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Return the documents whose total is an outlier within their run."""
    scored = with_run_zscore(documents, run_baselines(documents))
    return scored.where(F.abs("amount_global_zscore") > limits.extreme_zscore)


def account_outliers(lines: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Return the lines whose amount is an outlier for their ledger account within the run."""
    account_keys = ["source_file", "gl_account_id"]
    columns = ["row_id", "doc_id", *account_keys, "amount"]
    postings = lines.select(*columns).dropna(subset=["gl_account_id", "amount"])
    # With n values, no absolute z-score can exceed sqrt(n), so most accounts can be filtered out before the join.
    candidate_accounts = _aggregate_baselines(postings, account_keys, "amount").where(
        col("n") >= limits.extreme_zscore**2
    )
    return (
        lookup_join(postings, candidate_accounts, account_keys)
        .select(
            *columns,
            col("n").alias("n_postings"),
            _zscore("amount").alias("account_zscore")
        )
        .where(F.abs("account_zscore") > limits.extreme_zscore)
    )


def _aggregate_baselines(
    df: DataFrame, group_keys: Sequence[str], amount_col: str
) -> DataFrame:
    stddev = _safe_stddev(stddev_samp(amount_col), amount_col, amount_col)
    return df.groupBy(*group_keys).agg(
        count("*").alias("n"), money_mean(amount_col).alias("mean_amount"), stddev
    )


def _weighted_squared_deviations(weight: Column, value: Column) -> Column:
    """Compute the weighted sum of squared deviations using Spark's numerically stable covariance aggregates."""
    mean = F.sum(weight * value).cast("double") / F.sum(weight)
    sum_squares = count("*") * (
        covar_pop(weight * value, value) - mean * covar_pop(weight, value)
    )
    return greatest(sum_squares, lit(0.0))


def _safe_stddev(stddev: Column, min_col: str, max_col: str) -> Column:
    """Replace a zero or undefined sample standard deviation with 1, so that every z-score is defined."""
    has_variance = (F.min(min_col) < F.max(max_col)) & (stddev > 0)
    return when(has_variance, stddev).otherwise(1.0).alias("std_amount")


def _zscore(amount_col: str) -> Column:
    return F.round(
        (col(amount_col).cast("double") - col("mean_amount")) / col("std_amount"), 4
    )
