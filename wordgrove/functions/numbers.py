"""Parse and format numbers without raising on invalid values in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, lit, try_divide, when

# Stricter than Spark's casts, which also accept "NaN", "1d", "0x1p3" and surrounding tabs.
_NUMERIC = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_WHOLE_NUMBER = r"\A *+[+-]?[0-9]++ *+\z"


def is_numeric(text: Column) -> Column:
    """Check whether text is an ASCII decimal, with optional sign, point, exponent and spaces."""
    return text.rlike(_NUMERIC)


def to_number(text: Column) -> Column:
    """Parse a numeric string as a double, returning null if it is invalid."""
    return when(is_numeric(text), text.try_cast("double"))


def to_whole_number(text: Column) -> Column:
    """Parse an integer string (no point or exponent) as bigint; null if invalid or out of range."""
    return when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def to_label(value: Column) -> Column:
    """Convert a number or numeric string equal to 0 or 1 to a label; otherwise return null."""
    text = value.cast("string")
    number = to_number(text)
    # Fast path: nearly all labels are a single digit, so the first two branches skip the regex.
    return (
        when(text == "1", 1)
        .when(text == "0", 0)
        .when(number == 1, 1)
        .when(number == 0, 0)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def format_decimal(number: Column, decimals: int) -> Column:
    """Format to ``decimals`` places, rounding half away from zero and avoiding negative zero."""
    return format_string(f"%.{decimals}f", F.round(number, decimals) + 0.0)
