"""Tests for parsing numbers, timestamps and flags from strings. The malformed values are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, unix_seconds

from tallytrace.functions import parsing

VALID_AMOUNTS = {
    "1204.50": "1204.50",
    " -0.005 ": "-0.01",
    "0.00499": "0.00",
    "+.5": "0.50",
    "95524e-2": "955.24",
    "5E-3": "0.01",
    "0e99": "0.00",
    "1e-999999999": "0.00",
    "0" * 50 + "1.1" + "4" * 50: "1.14",
    "9999999999999999.99": "9999999999999999.99",
}
INVALID_AMOUNTS = (
    "9999999999999999.995",
    "1e999999999",
    "1.204,50",
    "NaN",
    "310.00-",
    "1 000",
    ".",
    "e1",
    "",
    "1\n",
    None,
)


def apply(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in df.select(parser(col("text"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount_rounds_to_cents_or_returns_null(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = [*map(Decimal, VALID_AMOUNTS.values()), *[None] * len(INVALID_AMOUNTS)]
    assert (
        apply(session, parsing.parse_amount, [*VALID_AMOUNTS, *INVALID_AMOUNTS])
        == expected
    )


def test_parse_datetime_requires_valid_value_and_exact_format(spark):
    valid = {
        "1970-01-02 00:00:01": 86401,
        "1969-12-31 23:59:59": -1,
        "2026-03-08 02:30:00": 1772937000,
    }
    invalid = [
        "2025-02-29 00:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01T00:00:00",
        "2026-1-1 00:00:00",
        "0000-01-01 00:00:00",
    ]
    epoch_seconds = apply(
        spark,
        lambda text: unix_seconds(parsing.parse_datetime(text, " ")),
        [*valid, *invalid],
    )
    assert epoch_seconds == [*valid.values(), *[None] * len(invalid)]


def test_parses_integers_doubles_and_flags(spark):
    assert apply(
        spark, parsing.parse_whole_number, [" -3 ", "+4", "1.0", "9" * 30]
    ) == [-3, 4, None, None]
    assert apply(spark, parsing.parse_number, ["1.25e1", "1e999", "inf", "1f"]) == [
        12.5,
        None,
        None,
        None,
    ]
    assert apply(
        spark, parsing.parse_flag, ["true", "True", "1", "TRUE", "yes", None]
    ) == [1, 1, 1, 0, 0, 0]
