"""Parse landed ledger CSV files with varying headers, stored as ``(file_name, file_text)`` rows.

Spark's CSV reader can't parse a string containing multiple records, so they are split in a single query plan with
built-in regex functions. Files on disk are read by ``tallytrace.sources.exports``, which maps headers the same way.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_element_at,
    when,
)

from tallytrace.distributed.joins import spread
from tallytrace.schema import LEDGER_FIELDS

DICTIONARY_FILE = "column_information.csv"
EXPLANATION_MARKER = "_expls"

# Maps explanation file headers to column names in the stored table.
EXPLANATION_COLUMNS = {
    "Belegnummer": "belegnummer",
    "Position": "belegposition",
    "Label": "label",
    "Kreditor": "kreditor",
    "Sachkonto": "sachkonto",
    "Material": "material",
    "Betrag Hauswaehr": "betrag_hauswaehr",
    "Betrag": "betrag",
    "Menge": "menge",
}

# Possessive quantifiers never backtrack, so long fields match in linear time without growing the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_IN_FILE = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"
_FIELD_AND_COMMA = rf'\G((?:"{_QUOTED_TEXT}")?+[^,]*+),'
# A field with an unclosed quote extends to the end of the file, or into a field on a later line.
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"(?![^,])|(?:"(?:[^"\n]++|"")*+"|(?!"))[^,]*+)'
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"


def catalog(files: DataFrame) -> DataFrame:
    """Return the kind, size, and row and column counts of every CSV file except the data dictionary."""
    records = col("records")
    return (
        files.where(_is_listed())
        .withColumn("records", _split_records())
        .select(
            "file_name",
            when(_is_explanation(), "explanation").otherwise("data").alias("kind"),
            (octet_length("file_text") / 2**20).alias("size_mb"),
            greatest(array_size(records) - 1, lit(0)).cast("bigint").alias("n_rows"),
            coalesce(array_size(_split_fields(get(records, 0))), lit(0)).alias(
                "n_cols"
            ),
        )
    )


def ledger_records(files: DataFrame) -> DataFrame:
    """Parse the data files into one row per record, using the clean ledger column names.

    A record is malformed if it has more fields than its header or an unclosed quote, since its fields may be
    misaligned. Its raw text goes in ``broken_record``, which is null for valid records. Records are repartitioned
    before their fields are split, so one large file doesn't cause a straggler task.
    """
    columns = {field.header: field.clean for field in LEDGER_FIELDS}
    records = (
        files.where(_is_listed() & ~_is_explanation())
        .select("file_name", _split_records().alias("records"))
        .transform(
            with_layout, transform(_split_fields(get("records", 0)), _unquote), columns
        )
        .select(
            "file_name",
            "width",
            "slots",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .where(col("record_no") > 0)
    )
    raw_fields = select_named_fields(
        spread(records).withColumn("fields", _split_fields(col("record"))), columns
    )
    return raw_fields.withColumns(
        {name: _unquote(col(name)) for name in columns.values()}
    )


def as_raw_lines(records: DataFrame) -> DataFrame:
    """Convert landed records to the raw line schema for profiling and cleaning."""
    fields = (col(field.clean).alias(field.raw) for field in LEDGER_FIELDS)
    return records.select(col("record_no").alias("row_id"), "source_file", *fields)


def with_layout(
    rows: DataFrame, header: Column, columns: Mapping[str, str]
) -> DataFrame:
    """Add ``width``, the size of the ``header`` array, and ``slots``, the 1-based positions of ``columns`` in it."""
    positions = [
        nullif(array_position("header", name), lit(0)).cast("int") for name in columns
    ]
    rows_with_header = rows.withColumn("header", header)
    return rows_with_header.withColumns(
        {"width": array_size("header"), "slots": array(*positions)}
    ).drop("header")


def select_named_fields(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Extract ``columns`` from each record's ``fields`` by header position, and flag malformed records."""
    values = (
        try_element_at("fields", col("slots")[index]) for index in range(len(columns))
    )
    is_malformed = (array_size("fields") > col("width")) | ~col("record").rlike(
        _CLOSED_RECORD
    )
    return records.select(
        col("file_name").alias("source_file"),
        col("record_no").cast("bigint"),
        *(value.alias(name) for value, name in zip(values, columns.values())),
        when(is_malformed, col("record")).alias("broken_record"),
    )


def field_count(record: Column) -> Column:
    """Return the number of fields in a raw CSV record."""
    return array_size(_split_fields(record))


def _is_listed() -> Column:
    return col("file_name").endswith(".csv") & (col("file_name") != DICTIONARY_FILE)


def _is_explanation() -> Column:
    return col("file_name").contains(EXPLANATION_MARKER)


def _split_records() -> Column:
    return regexp_extract_all(
        regexp_replace("file_text", r"\A\x{FEFF}", ""), lit(_RECORD), 0
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)


def _unquote(field: Column) -> Column:
    """Unquote and unescape a raw CSV field, returning null if it is empty."""
    unescaped = replace(
        regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1"), lit('""'), lit('"')
    )
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
