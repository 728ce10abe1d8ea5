"""Rule-based quality filters for individual documents and for hosts with high failure rates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    var_samp,
    when,
)

from tallytrace.distributed.joins import lookup_join
from tallytrace.llm.documents import (
    pack_documents,
    apply_text_kernel,
    store,
    unpack_documents,
)
from tallytrace.llm.kernels.signals import SIGNALS, measure_texts

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class Rules:
    """Thresholds for the quality rules. The first two are the base rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.75
    max_host_failure_rate: float = 0.5


def check_documents(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add quality signals, ``base_failed`` (a base rule failed) and ``rule_failed`` (any rule failed).

    The signals are ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters from ``#*$%&|<>``;
    ``n_lines``, lines containing a word; ``n_dup_lines``, duplicates of an earlier line; and ``n_repeat_words``,
    words in repeated 5-grams. A null text has no words, so it fails. Rows are checked independently and without
    truncation. Existing columns with these names are overwritten. Empty input produces empty output.
    """
    signals = apply_text_kernel(
        "text", ", ".join(f"{name} long" for name in SIGNALS), lambda: measure_texts
    )
    counts = {name: col("signals")[name] for name in SIGNALS}
    n_words = counts["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    rule_failed = (
        base_failed
        | (counts["n_symbols"] > rules.max_symbols_per_word * n_words)
        | (counts["n_dup_lines"] > rules.max_dup_line_share * counts["n_lines"])
    )
    return unpack_documents(
        pack_documents(documents, signals=signals),
        **counts,
        base_failed=base_failed,
        rule_failed=rule_failed,
    )


def with_host_verdicts(
    checked_documents: DataFrame, url_column: str = "source", rules: Rules = Rules()
) -> DataFrame:
    """Add ``host``, ``host_failure_rate`` and ``kept`` to checked documents. The input is scanned twice.

    A document is kept if it passes every rule and its host's smoothed failure rate is within the threshold.
    Documents without a host skip the host check. Duplicate rows are all counted, and existing columns with
    these names are overwritten.
    """
    rows = pack_documents(
        checked_documents, host=extract_host(col(url_column)), failed=col("rule_failed")
    )
    host_rates = estimate_host_failure_rates(rows.where(col("host").isNotNull()))
    failure_rate = col("host_failure_rate")
    is_kept = ~col("failed") & coalesce(
        failure_rate <= rules.max_host_failure_rate, lit(True)
    )
    return unpack_documents(
        lookup_join(rows, host_rates, ["host"], "left"),
        host=col("host"),
        host_failure_rate=failure_rate,
        kept=is_kept,
    )


def drop_rejected(
    documents: DataFrame, url_column: str = "source", rules: Rules = Rules()
) -> DataFrame:
    """Return the documents that ``with_host_verdicts`` marks as kept, with only their original columns."""
    rows = pack_documents(documents, text=col("text"), address=col(url_column))
    return unpack_documents(
        with_host_verdicts(check_documents(rows, rules), "address", rules).where("kept")
    )


def extract_host(url: Column) -> Column:
    """Return the URL's host, falling back to the whole value, in lower case and without a leading ``www.``."""
    host = coalesce(when(url.contains("://"), try_parse_url(url, lit("HOST"))), url)
    return regexp_replace(lower(host), r"^www\.", "")


def estimate_host_failure_rates(rows: DataFrame) -> DataFrame:
    """Compute each host's posterior mean failure rate from ``(host, failed)``, using a beta prior fitted to all hosts."""
    host_counts = store(
        rows.groupBy("host").agg(
            count("*").alias("documents"), count_if("failed").alias("failures")
        )
    )
    prior_mean, prior_strength = fit_beta_prior(host_counts)
    failure_rate = (col("failures") + prior_mean * prior_strength) / (
        col("documents") + prior_strength
    )
    return host_counts.select("host", failure_rate.alias("host_failure_rate"))


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) from host failure rates by the method of moments.

    Hosts are weighted equally, regardless of size. Only variance in excess of sampling variance weakens the prior.
    """
    failure_rate = col("failures") / col("documents")
    mean, variance, mean_inverse_size = host_counts.agg(
        avg(failure_rate), var_samp(failure_rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, max_strength if variance == 0 else min_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, max(min_strength, 1 / max(correlation, 1 / (1 + max_strength)) - 1)
