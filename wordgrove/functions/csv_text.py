"""The library's shared CSV parser: RFC 4180, but stray quotes never cause a record to be lost.

A field is quoted if it starts with a quote and the next unescaped quote is followed by a comma or
a line ending. Any other quote is a literal character. Empty lines are skipped. All quantifiers are
possessive, which keeps matching linear and avoids stack overflows on long inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_CONTENT}"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
# Matches from the start of a field to the end of a line whose last field has an unclosed quote.
_UNTERMINATED_RECORD = rf'(?:(?>"{_QUOTED_CONTENT}"(?=,)|(?!"{_QUOTED_CONTENT}(?:"\r?)?\z)[^,]*+),)*+"{_QUOTED_CONTENT}\z'


def records_of(text: Column) -> Column:
    """Split CSV text into records. The text must start and end on record boundaries."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record (see :func:`records_of`), or null if there is none."""
    return regexp_substr(text, lit(_RECORD))


def raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field returned by :func:`raw_fields`."""
    content = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf'\A"{_QUOTED_CONTENT}"\z')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    values = transform(raw_fields(record), unquoted)
    return when(record.contains('"'), values).otherwise(split(record, ","))


def quote_transitions(line: Column, *extra_cols: Column) -> Column:
    """Return a struct of a line's quote state transitions, or null if it has no unescaped quotes.

    At the start of a record, ``opens`` is true if the line opens a multiline quoted field. Inside
    such a field, ``closes`` is true if the line terminates it validly, and ``reopens`` if it then
    opens another. ``extra_cols`` are appended as additional struct fields.
    """
    transitions = struct(
        line.rlike(rf"\A{_UNTERMINATED_RECORD}").alias("opens"),
        line.rlike(rf'\A{_QUOTED_CONTENT}"(?:,|\r?\z)').alias("closes"),
        line.rlike(rf'\A{_QUOTED_CONTENT}",{_UNTERMINATED_RECORD}').alias("reopens"),
        *extra_cols,
    )
    return when(
        line.contains('"') & ~line.rlike(rf"\A{_QUOTED_CONTENT}\z"), transitions
    )
