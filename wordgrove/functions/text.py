"""Text tokenization helpers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    collate,
    lit,
    lower,
    regexp_extract_all,
    split,
)

# Default separator: any character other than an ASCII letter, digit or underscore.
NON_WORD = r"\W"


def lower_case(text: Column) -> Column:
    """Lowercase text using locale-independent Unicode rules.

    Plain ``lower`` uses each executor's locale, and a Turkish locale maps ``I`` to a dotless i.
    The ``UNICODE`` collation gives the same result on every executor.
    """
    return collate(lower(collate(text.cast("string"), "UNICODE")), "UTF8_BINARY")


def tokens(text: Column, separator: str = NON_WORD) -> Column:
    """Split text on the ``separator`` regex into lowercase tokens, keeping order and duplicates.

    Empty tokens are dropped, numeric input is cast to string, and null input returns null.
    """
    if separator == NON_WORD:
        return regexp_extract_all(lower_case(text), lit(r"\w+"), 0)
    return array_remove(split(lower_case(text), separator), "")


def remove_words(words: Column, stop_words: Collection[str]) -> Column:
    """Remove ``stop_words`` from ``words``. Unlike ``array_except``, this keeps duplicates."""
    if not stop_words:
        return words
    return F.filter(words, lambda word: ~word.isin(sorted(stop_words)))


def count_occurrences(words: Column, term: Column) -> Column:
    """Count the occurrences of ``term`` in ``words``."""
    return array_size(words) - array_size(array_remove(words, term))


def join_words(words: Column) -> Column:
    """Join words with single spaces, returning null for null input."""
    return array_join(words, " ")
