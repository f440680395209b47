"""Tokenize text and match tokens against a stop word list or vocabulary of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from wordgrove.functions.names import named
from wordgrove.functions.text import NON_WORD, lower_case, tokens, remove_words
from wordgrove.operators.joins import join_results
from wordgrove.settings import MAX_TERMS
from wordgrove.sources.small_tables import broadcast_if_small, collect_if_small

# Word lists up to this length are inlined in the query plan as a hash set; longer ones are joined.
MAX_INLINE_WORDS = 20_000


def tokenize(df: DataFrame, text_col: str, separator: str = NON_WORD) -> DataFrame:
    """Add a ``words`` column containing the tokens of ``text_col``."""
    return df.withColumn("words", tokens(named(text_col), separator))


def remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``filtered``: ``words`` with stop words removed. Stop words are lowercased first."""
    return _remove_listed_words(
        df, stop_words.select(lower_case(col("word"))), "filtered"
    )


def count_known_terms(
    df: DataFrame, keys: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Return count vectors of ``words`` in long format: keys, ``term_index`` and ``term_count``.

    Counts come from run-length encoding the sorted words, which avoids a group-by.
    """
    words = col("words")
    run_ends = col("run_ends")

    def encode_run(end: Column, run_no: Column) -> Column:
        start = coalesce(get(run_ends, run_no - 1), lit(0))
        return struct(
            get(words, end - 1).alias("term"), (end - start).alias("term_count")
        )

    def get_run_end(word: Column, position: Column) -> Column:
        return when(~word.eqNullSafe(get(words, position + 1)), position + 1)

    return (
        df.select(*keys, sort_array(words).alias("words"))
        .withColumn("run_ends", array_compact(transform(words, get_run_end)))
        .select(*keys, inline(transform(run_ends, encode_run)))
        .join(
            broadcast_if_small(vocabulary.select("term", "term_index"), MAX_TERMS),
            "term",
        )
        .select(*keys, "term_index", "term_count")
    )


def compute_vocabulary_coverage(
    df: DataFrame, by: Sequence[Column | str], vocabulary: DataFrame
) -> DataFrame:
    """Compute coverage per group, counting out-of-vocabulary tokens and texts with no matches."""
    token_counts = _remove_listed_words(
        df, vocabulary.select("term"), "unknown"
    ).withColumns({"n_words": size("words"), "n_ignored": size("unknown")})
    totals = token_counts.groupBy(*by).agg(
        count("*").alias("n_texts"),
        F.sum("n_words").alias("n_tokens"),
        F.sum("n_ignored").alias("n_unknown"),
        count_if(col("n_ignored") == col("n_words")).alias("n_zero_vectors"),
    )
    n_known = col("n_tokens") - col("n_unknown")
    return totals.withColumn("known_share", try_divide(n_known, "n_tokens"))


def _remove_listed_words(
    df: DataFrame, excluded_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: ``words`` without those in the single-column ``excluded_df``.

    Token order and duplicates are preserved.
    """
    excluded_df = excluded_df.toDF("word").dropna()
    collected_words = collect_if_small(excluded_df, MAX_INLINE_WORDS)
    if collected_words is not None:
        excluded_words = set(collected_words["word"].to_pylist())
        return df.withColumn(output_col, remove_words(col("words"), excluded_words))

    matches_df = (
        df.select("words")
        .distinct()
        .withColumn("word", explode(array_distinct("words")))
        .join(excluded_df, "word", "left_semi")
        .groupBy("words")
        .agg(collect_list("word").alias("_listed"))
    )
    joined_df = join_results(df, matches_df, ["words"])
    filtered = F.filter(
        "words", lambda word: ~array_contains("_listed", word).eqNullSafe(True)
    )
    return joined_df.withColumn(output_col, filtered).drop("_listed")
