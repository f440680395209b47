"""Validate and clean labelled rows for training and evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    count_if,
    isnan,
    lit,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType

from wordgrove.errors import InvalidSettingError
from wordgrove.functions.names import named
from wordgrove.functions.numbers import to_label, to_number
from wordgrove.sources.small_tables import create_literal_table

DROP_REASONS = (
    "null_title",
    "null_label",
    "null_other",
    "bad_rating",
    "bad_label",
    "other_label",
)
OUTCOMES = (*DROP_REASONS, "kept_0", "kept_1")


@dataclass(frozen=True)
class Layout:
    """Column mapping for a labelled dataset. Only ``text`` and ``label`` are required.

    ``index`` is the row number and the only nullable column. The ``numeric`` columns must hold
    valid numbers. All other columns are passed through and must be non-null.
    """

    text: str = "book_title"
    label: str = "should_read"
    index: str | None = "row_id"
    numeric: tuple[str, ...] = ("book_rating",)

    def index_of(self, df: DataFrame) -> str | None:
        """Return the index column name, or ``None`` if ``df`` does not have it."""
        return self.index if self.index in df.columns else None

    def split_key(self, df: DataFrame) -> str:
        """Return the key column for a hold-out split: the index if present, otherwise the text."""
        return self.index_of(df) or self.text


RATINGS_LAYOUT = Layout()
RATED_TEST_ROWS_LAYOUT = Layout(index="row_no")
TEST_ROWS_LAYOUT = Layout(index="row_no", numeric=())
# Column names in a ratings CSV file; Spark names a blank first header ``_c0``.
RATINGS_CSV_LAYOUT = Layout(
    text="Book-Title", label="Should-Read", index="_c0", numeric=("Book-Rating",)
)


def is_clean(df: DataFrame, layout: Layout = RATINGS_LAYOUT) -> Column:
    """Return a predicate for complete rows with valid numeric columns and a label of 0 or 1."""
    _require_columns(df, layout)
    not_null_checks = [
        _is_populated(df, name) for name in df.columns if name != layout.index
    ]
    numeric_checks = [
        col.isNotNull() for col in _parse_numeric_columns(df, layout.numeric).values()
    ]
    return reduce(
        and_,
        [*not_null_checks, to_label(named(layout.label)).isNotNull(), *numeric_checks],
    )


def clean(
    df: DataFrame, layout: Layout = RATINGS_LAYOUT, keep_index: bool = False
) -> DataFrame:
    """Drop invalid rows and cast text to string, numeric columns to double and labels to 0 or 1.

    Duplicate rows and empty texts are retained, and classes are not rebalanced. Both classes are
    read in a single scan.
    """
    valid_df = df.filter(is_clean(df, layout)).withColumns(
        {
            **_parse_numeric_columns(df, layout.numeric),
            layout.text: named(layout.text).cast("string"),
            layout.label: to_label(named(layout.label)),
        }
    )
    return valid_df if keep_index or not layout.index else valid_df.drop(layout.index)


def nullify_invalid_rows(
    df: DataFrame, layout: Layout, keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` plus ``text`` and ``label``, which are set to null for invalid rows.

    Unlike a filter, this lets groups with no valid rows still appear in a report.
    """
    label = when(is_clean(df, layout), to_label(named(layout.label)))
    text = named(layout.text).alias("text")
    labelled_df = df.select(*map(named, keep_cols), text, label.alias("label"))
    return labelled_df.withColumn(
        "text", when(F.col("label").isNotNull(), F.col("text"))
    )


def with_outcome(df: DataFrame, layout: Layout = RATINGS_LAYOUT) -> DataFrame:
    """Add ``outcome``: the first reason :func:`clean` would drop the row, or its class if valid."""
    _require_columns(df, layout)
    not_null_checks = [
        _is_populated(df, name) for name in df.columns if name != layout.index
    ]
    numeric_checks = [
        col.isNotNull() for col in _parse_numeric_columns(df, layout.numeric).values()
    ]
    label = _parse_numeric_columns(df, [layout.label])[layout.label]
    return df.withColumn(
        "outcome",
        when(~_is_populated(df, layout.text), "null_title")
        .when(~_is_populated(df, layout.label), "null_label")
        .when(~reduce(and_, not_null_checks), "null_other")
        .when(~reduce(and_, numeric_checks, lit(True)), "bad_rating")
        .otherwise(
            coalesce(
                concat(lit("kept_"), to_label(named(layout.label)).cast("string")),
                when(label.isNull(), "bad_label").otherwise("other_label"),
            )
        ),
    )


def count_outcomes(df: DataFrame) -> DataFrame:
    """Return one row per possible ``outcome``, with its ``n_rows`` and ``share`` of all rows."""

    def sum_outcome(outcome: str) -> Column:
        return zeroifnull(
            F.sum(when(F.col("outcome") == outcome, F.col("count")))
        ).alias(outcome)

    counts = df.groupBy("outcome").count()
    totals = counts.agg(F.sum("count").alias("all_rows"), *map(sum_outcome, OUTCOMES))
    return totals.unpivot("all_rows", list(OUTCOMES), "outcome", "n_rows").select(
        "outcome", "n_rows", try_divide("n_rows", "all_rows").alias("share")
    )


def union_sources(
    sources: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Union the sources by column name, tagging each row with its ``source``."""
    tagged_dfs = [
        df.select(lit(name).alias("source"), *map(named, columns))
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def aggregate_text_counts(
    df: DataFrame, layout: Layout = RATINGS_LAYOUT, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate clean rows into text counts: ``n_rows`` and ``n_positive`` per distinct ``text``.

    These counts are sufficient for vocabulary fitting, training and most evaluations. Map-side
    aggregation prevents skew from frequent titles, and each text is tokenized and scored only once.
    """
    return df.groupBy(*by, named(layout.text).alias("text")).agg(
        count("*").alias("n_rows"),
        count_if(named(layout.label) == 1).alias("n_positive"),
    )


def merge_text_counts(text_counts: DataFrame) -> DataFrame:
    """Roll up text counts to one row per ``text``, summing over any other grouping columns."""
    return text_counts.groupBy("text").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive")
    )


def add_placeholder_row(text_counts: DataFrame) -> DataFrame:
    """Append a zero-count row so that reports contain all expected rows even for empty input."""
    schema = "text string, n_rows bigint, n_positive bigint"
    return text_counts.unionByName(
        create_literal_table(text_counts.sparkSession, schema, [("", 0, 0)])
    )


def _require_columns(df: DataFrame, layout: Layout) -> None:
    missing_cols = [
        name for name in (layout.text, layout.label) if name not in df.columns
    ]
    if missing_cols:
        raise InvalidSettingError(
            f"the input lacks {missing_cols}; its columns are {df.columns}"
        )


def _is_populated(df: DataFrame, col_name: str) -> Column:
    if isinstance(df.schema[col_name].dataType, (FloatType, DoubleType)):
        return named(col_name).isNotNull() & ~isnan(named(col_name))
    return named(col_name).isNotNull()


def _parse_numeric_columns(
    df: DataFrame, col_names: Sequence[str]
) -> dict[str, Column]:
    """Parse columns as doubles, with null for non-numeric values. Missing columns are skipped."""
    parsed_cols = {}
    for field in df.schema:
        if field.name not in col_names:
            continue
        col = named(field.name)
        if isinstance(field.dataType, NumericType):
            parsed_cols[field.name] = when(
                _is_populated(df, field.name), col.cast("double")
            )
        else:
            parsed_cols[field.name] = to_number(col.cast("string"))
    return parsed_cols
