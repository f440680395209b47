"""Text, array and span column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wordgrove.functions.names import named


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if several lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(text_col: str) -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(named(text_col).cast("string")), lit(""))


def text_bytes(text_col: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return coalesce(named(text_col).cast("string"), lit("")).cast("binary")


def document_key(id_col: str, text_col: str) -> Column:
    """Build an (id, text hash) key that identifies documents even with null or duplicate ids."""
    text = named(text_col)
    # Keep the hash nullable to match the schema of a written table. Otherwise, joining to such a
    # table would cast the key and trigger another shuffle.
    text_hash = when(text.isNotNull(), xxhash64(text))
    return struct(named(id_col).alias("id"), text_hash.alias("text_hash"))


def nest_columns(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(named, df.columns)).alias("row")


def unnest_columns(
    df: DataFrame, extra_columns: dict[str, Column] | None = None
) -> DataFrame:
    """Undo :func:`nest_columns`. An extra column replaces any input column with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name) for name in _nested_column_names(df)
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (extra_columns or {}).items()
    }
    return df.select(*columns.values())


def _nested_column_names(df: DataFrame) -> list[str]:
    return df.schema["row"].dataType.names


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. running sum or max) in O(log n) passes."""

    def scan_step(acc: Column, bit: Column) -> Column:
        stride = call_function("shiftleft", lit(1), bit)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        n_bits = length(F.bin(F.size(items)))
        return aggregate(sequence(lit(0), n_bits - 1), items, scan_step)

    return bind(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast("array<struct<start: int, end: int>>")


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def merge(items: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return coalesce(get(items, i).end < get(items, i + 1).start, lit(True))

        first_spans = F.filter(items, lambda _, i: has_gap_after(i - 1))
        last_spans = F.filter(items, lambda _, i: has_gap_after(i))
        return zip_with(
            first_spans, last_spans, lambda first, last: span(first.start, last.end)
        )

    return bind(spans, merge)


def gaps_between(spans: Column, size: Column) -> Column:
    """Return the gap before each of the sorted spans, plus the trailing gap up to ``size``."""

    def build_gaps(items: Column) -> Column:
        def build_gap(i: Column) -> Column:
            start = coalesce(get(items, i - 1).end, lit(0))
            return span(start, greatest(start, coalesce(get(items, i).start, size)))

        return transform(sequence(lit(0), F.size(items)), build_gap)

    return bind(spans, build_gaps)


def extract_gaps(data: Column, spans: Column) -> Column:
    """Return the bytes of each gap between the spans as strings, which may be invalid UTF-8."""

    def slice_gaps(content: Column) -> Column:
        return transform(
            gaps_between(spans, length(content)),
            lambda gap: substring(content, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )

    return bind(data, slice_gaps)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, s: total + s.end - s.start
    )
