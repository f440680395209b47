"""Update term counts as ratings arrive, so a vocabulary can be refitted without historical rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wordgrove.errors import InvalidSettingError
from wordgrove.functions.text import NON_WORD
from wordgrove.operators.cleaning import (
    RATINGS_LAYOUT,
    Layout,
    clean,
    aggregate_text_counts,
)
from wordgrove.operators.vocabulary import count_terms, rank_terms
from wordgrove.settings import VocabularySettings
from wordgrove.sources.merged_tables import MergedTables, create_counter_table
from wordgrove.streaming.sinks import start_merge_stream


def start_term_count_stream(
    ratings: DataFrame,
    location: str,
    layout: Layout = RATINGS_LAYOUT,
    separator: str = NON_WORD,
    every: str | None = None,
) -> StreamingQuery:
    """Accumulate term counts from each micro-batch's cleaned rows, including rare terms."""

    def count_batch_terms(batch: DataFrame) -> dict[str, DataFrame]:
        counts = count_terms(aggregate_text_counts(batch, layout), separator)
        return {"terms": counts.select("term", "tf", "df")}

    sink = _open_tables(ratings.sparkSession, location)
    return start_merge_stream(clean(ratings, layout), count_batch_terms, sink, every)


def read_vocabulary(
    spark: SparkSession,
    location: str,
    settings: VocabularySettings = VocabularySettings(),
) -> DataFrame:
    """Build a vocabulary from the stored counts, equivalent to fitting on all rows seen so far."""
    if 0 < settings.min_df < 1:
        raise InvalidSettingError(
            "stored term counts take min_df as a number of rows, not a share"
        )
    counts = _open_tables(spark, location).read()["terms"]
    return rank_terms(counts.filter(col("df") >= settings.min_df), settings.max_terms)


def _open_tables(spark: SparkSession, location: str) -> MergedTables:
    return create_counter_table(spark, location, "terms", "term string", ("tf", "df"))
