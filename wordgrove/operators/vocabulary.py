"""Compute term frequencies and select the feature vocabulary.

The input is counts per distinct text; see
:func:`wordgrove.operators.cleaning.aggregate_text_counts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    when,
)

from wordgrove.errors import EmptyVocabularyError
from wordgrove.functions.impurity import IMPURITIES
from wordgrove.functions.numbers import ratio_or_zero
from wordgrove.functions.text import NON_WORD, lower_case, tokens
from wordgrove.operators.sampling import first_rows
from wordgrove.settings import VocabularySettings
from wordgrove.sources.scratch import materialize


def count_terms(text_counts: DataFrame, separator: str = NON_WORD) -> DataFrame:
    """Compute term frequency (``tf``) and document frequency (``df``, ``df_positive``) per term.

    In a text's sorted tokens, a term's first occurrence differs from the previous token. This gives
    both frequencies in one pass, and frequent terms are partially aggregated before the shuffle.
    """
    texts = text_counts.withColumn("words", sort_array(tokens(col("text"), separator)))
    occurrences = texts.select("*", posexplode_outer("words").alias("position", "term"))
    is_first = ~col("term").eqNullSafe(get("words", col("position") - 1))
    return (
        occurrences.filter(col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.sum("n_rows").alias("tf"),
            F.sum(when(is_first, col("n_rows"))).alias("df"),
            F.sum(when(is_first, col("n_positive"))).alias("df_positive"),
        )
    )


def meets_min_df(min_df: float, n_rows: Column) -> Column:
    """Check whether ``df`` meets ``min_df``: a count, or a fraction of ``n_rows`` if below 1."""
    return col("df") >= min_df if min_df >= 1 else try_divide("df", n_rows) >= min_df


def rank_terms(term_stats: DataFrame, max_terms: int) -> DataFrame:
    """Keep the most frequent terms and assign ``term_index`` by descending ``tf``, then by term.

    Unlike in ``CountVectorizer.fit``, ties are broken by term, so the vocabulary does not depend
    on partitioning.
    """
    ranked = first_rows(term_stats, [desc("tf"), "term"], max_terms)
    return ranked.select((col("place") - 1).alias("term_index"), *term_stats.columns)


def select_vocabulary(
    text_counts: DataFrame,
    settings: VocabularySettings = VocabularySettings(),
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the ranked terms, if any. Words in ``excluded`` do not count toward ``max_terms``."""
    n_rows = text_counts.agg(F.sum("n_rows")).scalar()
    candidates = count_terms(text_counts, settings.separator).filter(
        meets_min_df(settings.min_df, n_rows)
    )
    if excluded is not None:
        excluded_terms = excluded.select(lower_case(col("word")).alias("term"))
        candidates = candidates.join(excluded_terms, "term", "left_anti")
    return rank_terms(candidates, settings.max_terms)


def fit_vocabulary(
    text_counts: DataFrame,
    settings: VocabularySettings = VocabularySettings(),
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Compute the vocabulary (``term_index``, ``term``, ``tf``, ``df``); raise if it is empty."""
    ranked = select_vocabulary(text_counts, settings, excluded).drop("df_positive")
    vocabulary = materialize(ranked, "vocabulary")
    if vocabulary.isEmpty():
        raise EmptyVocabularyError(settings.min_df)
    return vocabulary


def compare_vocabularies(
    old_vocabulary: DataFrame, new_vocabulary: DataFrame
) -> DataFrame:
    """Return each term's ``old_index``, ``new_index`` and ``change`` type."""
    old_terms = old_vocabulary.select("term", col("term_index").alias("old_index"))
    new_terms = new_vocabulary.select("term", col("term_index").alias("new_index"))
    return old_terms.join(new_terms, "term", "full").withColumn(
        "change",
        when(col("old_index").isNull(), "added")
        .when(col("new_index").isNull(), "removed")
        .when(col("old_index") != col("new_index"), "moved")
        .otherwise("same"),
    )


def compute_split_impurity(
    text_counts: DataFrame, settings: VocabularySettings = VocabularySettings()
) -> DataFrame:
    """Compute Gini and entropy before and after splitting on each vocabulary term's presence."""
    text_counts = materialize(text_counts, "tally")
    totals = struct(F.sum("n_rows").alias("n"), F.sum("n_positive").alias("positive"))
    terms = select_vocabulary(text_counts, settings).withColumn(
        "corpus", text_counts.agg(totals).scalar()
    )

    n = col("corpus.n")
    n_positive = col("corpus.positive")
    doc_freq = col("df")
    positive_freq = col("df_positive")
    absent_pos_rate = ratio_or_zero(n_positive - positive_freq, n - doc_freq)
    metrics = [doc_freq.alias("n_rows"), positive_freq.alias("n_positive")]
    for name, impurity in IMPURITIES.items():
        weighted_sum = doc_freq * impurity(positive_freq / doc_freq) + (
            n - doc_freq
        ) * impurity(absent_pos_rate)
        metrics.append(impurity(n_positive / n).alias(f"{name}_before"))
        metrics.append((weighted_sum / n).alias(f"{name}_after"))
    return terms.select("term", *metrics)
