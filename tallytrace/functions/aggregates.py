"""Aggregates and ratios with the defaults that ledger reports use."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide
from pyspark.sql.internal import InternalFunction

from tallytrace.schema import TOTAL_AMOUNT


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_AMOUNT)


def count_sum(count: Column | str) -> Column:
    """Return the sum of the non-null counts, or 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def money_mean(amount: str) -> Column:
    """Compute the mean of a decimal column from its exact sum; ``avg`` would round it to six decimal places."""
    return try_divide(F.sum(amount).cast("double"), F.count(amount))


def top_two_values(value: Column) -> Column:
    """Return an array of the two largest non-null values in descending order, buffering at most two values."""
    return InternalFunction.collect_top_k(value, 2, False)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or 0 if it is undefined."""
    return coalesce(try_divide(numerator.cast("double"), denominator), lit(0.0))
