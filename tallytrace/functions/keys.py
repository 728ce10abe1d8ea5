"""Identifiers, lookups and grouping keys."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    expr,
    get,
    lit,
    pmod,
    replace,
    when,
)

# Placeholder for a null component of a composite id.
_MISSING = "nan"


def extend_id(parent: Column, suffix: Column) -> Column:
    """Build the id ``<parent>_<suffix>``, using a placeholder for a null suffix."""
    return concat(parent, lit("_"), coalesce(suffix, lit(_MISSING)))


def run_scoped_id(value: Column) -> Column:
    """Prefix ``value`` with the row's run name, because ids are reused across runs."""
    return extend_id(replace("source_file", lit(".csv")), value)


def translate(value: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Look up ``value`` in a small constant mapping, returning ``default`` for unknown or null values."""
    return coalesce(
        *(when(value == key, result) for key, result in mapping.items()), lit(default)
    )


def block_start(value: Column, width: int) -> Column:
    """Return the start of the block containing ``value`` by rounding down to a multiple of ``width``."""
    return value - pmod(value, lit(width))


def bisect_right(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= ``value`` using binary search. The array must have at most ``max_size`` elements."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = (str(1 << power) for power in reversed(range(max_size.bit_length())))
    return aggregate(expr(f"array({', '.join(steps)})"), lit(0), advance)
