"""Access sparse count vectors without converting them to dense vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    concat_ws,
    flatten,
    sequence,
    shiftleft,
    shiftright,
    transform,
    unwrap_udt,
)

_COUNT_BITS = 32


def term_counts(features: Column) -> Column:
    """Return a sparse vector's entries as ``array<struct<term_index, term_count>>``, by index."""
    vector = unwrap_udt(features)
    return arrays_zip(
        vector["indices"].alias("term_index"),
        vector["values"].cast("array<int>").alias("term_count"),
    )


def format_term_counts(features: Column) -> Column:
    """Format a sparse vector as ``index:count`` pairs, such as ``0:2 17:1``."""
    entries = transform(
        term_counts(features),
        lambda e: concat_ws(":", e["term_index"], e["term_count"]),
    )
    return array_join(entries, " ")


def marks(features: Column) -> Column:
    """Encode the split conditions that a count vector satisfies, one per term occurrence.

    Each mark packs a term index ``t`` and a count ``k`` into a bigint meaning "``t`` occurs more
    than ``k`` times". Marks sort by term index, then by count.
    """

    def encode_term(entry: Column) -> Column:
        base = shiftleft(entry["term_index"].cast("bigint"), _COUNT_BITS)
        return sequence(base, base + entry["term_count"] - 1)

    return flatten(transform(term_counts(features), encode_term))


def mark_feature(encoded_split: Column) -> Column:
    """Extract the term index from a split condition encoded by :func:`marks`."""
    return shiftright(encoded_split, _COUNT_BITS).cast("int")


def mark_threshold(encoded_split: Column) -> Column:
    """Return the threshold that a term count must exceed to satisfy an encoded split condition."""
    return encoded_split % (1 << _COUNT_BITS) + 0.5
