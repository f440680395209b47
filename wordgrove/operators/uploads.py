"""Parse uploaded CSV files that each have their own header.

Spark's CSV reader applies one header to all files and cannot read text stored in a column. This
module parses a table of uploads (``file_id``, ``csv_text``) with column expressions, so any
number of files takes one scan, and a malformed file affects only its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_and,
    coalesce,
    col,
    count_if,
    format_string,
    get,
    greatest,
    inline_outer,
    lit,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wordgrove.functions.csv_text import records_of, split_fields
from wordgrove.functions.numbers import is_numeric, to_label, to_number, to_whole_number
from wordgrove.operators.cleaning import RATINGS_CSV_LAYOUT

INDEX = ""
TITLE = RATINGS_CSV_LAYOUT.text
LABEL = RATINGS_CSV_LAYOUT.label
(RATING,) = RATINGS_CSV_LAYOUT.numeric

RECORDS_PER_CHUNK = 2_000

# Candidate column types, narrowest first. Columns matching none of them fall back to string.
_TYPES = ("int", "bigint", "double", "boolean")


def split_records(uploads: DataFrame, keep_chunk_no: bool = False) -> DataFrame:
    """Return one row per ``record``, with its ``fields``, its file's ``header`` and other columns.

    A file without records yields one row with null ``record`` and ``fields``. Records are
    repartitioned in chunks before field parsing, so a large file does not cause a straggler task.
    """
    other_cols = [name for name in uploads.columns if name != "csv_text"]
    lines = records_of(col("csv_text")).alias("lines")
    starts = sequence(lit(2), greatest(size("lines"), lit(2)), lit(RECORDS_PER_CHUNK))
    chunks = transform(starts, lambda start: F.slice("lines", start, RECORDS_PER_CHUNK))
    records = transform(
        "chunk",
        lambda line: struct(line.alias("record"), split_fields(line).alias("fields")),
    )
    return (
        uploads.select(*other_cols, lines)
        .withColumn("header", coalesce(split_fields(get("lines", 0)), array()))
        .select(*other_cols, "header", posexplode(chunks).alias("chunk_no", "chunk"))
        .repartition(*other_cols, "chunk_no")
        .select(
            *other_cols, *["chunk_no"] * keep_chunk_no, "header", inline_outer(records)
        )
    )


def field(name: str) -> Column:
    """Look up a field by header name; return null if it is empty or the column is missing."""
    position = array_position("header", name).cast("int") - 1
    return nullif(get("fields", position), lit(""))


def is_well_formed() -> Column:
    """Check whether a row is a record with the same number of fields as its header."""
    return col("fields").isNotNull() & (size("fields") == size("header"))


def parse_rating_columns() -> list[Column]:
    """Parse the index, title, rating and label. Invalid numbers become null; titles stay text."""
    return [
        to_whole_number(field(INDEX)).alias("row_index"),
        field(TITLE).alias("book_title"),
        to_number(field(RATING)).alias("book_rating"),
        to_number(field(LABEL)).alias("should_read"),
    ]


def validate_records(records: DataFrame) -> DataFrame:
    """Validate parsed records for training or testing.

    ``verdict`` is ``'kept'`` or the rejection reason. Valid records have ``book_title`` and
    ``should_read``; only rejected records retain their raw ``record``. ``status`` is per file.
    """
    has_required_cols = array_contains("header", TITLE) & array_contains(
        "header", LABEL
    )
    empty_flags = zip_with(
        "header", "fields", lambda name, value: (name != INDEX) & (value == "")
    )
    validation_result = (
        when(~has_required_cols, "missing_column")
        .when(~is_well_formed(), "malformed")
        .when(array_contains(empty_flags, True), "incomplete")
        .when(col("should_read").isNull(), "bad_label")
        .otherwise("kept")
    )
    is_valid = col("verdict") == "kept"
    return (
        records.withColumn("should_read", field(LABEL))
        .withColumn("should_read", to_label(col("should_read")))
        .withColumn("verdict", when(col("record").isNotNull(), validation_result))
        .withColumns(
            {
                "status": when(has_required_cols, "ok").otherwise("missing_column"),
                "book_title": when(is_valid, field(TITLE)),
                "should_read": when(is_valid, col("should_read")),
                "record": when(~is_valid, col("record")),
            }
        )
        .drop("header", "fields")
    )


def get_rejected_records(labelled: DataFrame) -> DataFrame:
    """Return the records rejected by :func:`validate_records`, with their file ID and reason."""
    return labelled.filter(col("verdict") != "kept").select(
        "file_id", "record", "verdict"
    )


def infer_schemas(records: DataFrame) -> DataFrame:
    """Return the name, narrowest compatible type and null count of each column in each file.

    Each value yields a bitmask of compatible types, and a column's masks are combined with AND.
    """
    values = records.select(
        "file_id",
        "header",
        "fields",
        posexplode_outer("header").alias("column_no", "name"),
    ).withColumn("value", when(is_well_formed(), get("fields", col("column_no"))))
    value = col("value")
    column_stats = (
        values.filter(col("column_no").isNotNull())
        .groupBy("file_id", "column_no", "name")
        .agg(
            bit_and(compatible_type_mask(value)).alias("types"),
            count_if(value == "").alias("n_null"),
        )
    )
    default_name = format_string("_c%d", "column_no")
    return column_stats.select(
        "file_id",
        "column_no",
        when(col("name") == INDEX, default_name)
        .otherwise(col("name"))
        .alias("column_name"),
        narrowest_type(col("types")).alias("column_type"),
        "n_null",
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a bitmask from :func:`compatible_type_mask`."""
    candidates = [
        when(type_mask.bitwiseAND(_types_to_bitmask(name)) > 0, name) for name in _TYPES
    ]
    return coalesce(*candidates, lit("string"))


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types a string can be parsed as, or null if it is null or empty."""
    is_digit = (octet_length(value) == 1) & value.between("0", "9")
    # Failed casts are slow, so use a range check to distinguish int from bigint.
    bigint_value = value.try_cast("bigint")
    integer_mask = (
        when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _types_to_bitmask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), _types_to_bitmask("bigint", "double"))
        .otherwise(_types_to_bitmask("double"))
    )
    return (
        when(
            is_digit | value.rlike(r"\A[0-9]{1,9}+\z"),
            _types_to_bitmask("int", "bigint", "double"),
        )
        .when(value.rlike(r"\A[+-]?[0-9]++\z"), integer_mask)
        .when(is_numeric(value) | (value == "NaN"), _types_to_bitmask("double"))
        .when(value.rlike(r"\A(?i:true|false)\z"), _types_to_bitmask("boolean"))
        .when(value != "", 0)
    )


def _types_to_bitmask(*types: str) -> int:
    return sum(1 << _TYPES.index(name) for name in types)
