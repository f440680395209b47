"""Reject documents whose character or common-word distribution is an outlier for their language.

Each language's reference histograms are fitted on the corpus itself. Documents are compared with
them by Jensen-Shannon distance, which ranges from 0 to 1. Everything is a Spark SQL expression,
and evaluation needs no shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wordgrove.functions.literals import literal_array
from wordgrove.functions.names import named
from wordgrove.llm.expressions import bind, nest_columns, unnest_columns, text_or_empty

# In Java regexes, whitespace is the space character and U+0009 to U+000D.
WORD = r"\S+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
# Character classes besides lowercase, whitespace and the catch-all: uppercase letters, caseless
# letters, digits and prose punctuation.
RARER_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"[\p{Lo}\p{Lm}\p{M}]",
    r"\p{N}",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}]""",
)
N_CLASSES = len(RARER_CLASSES) + 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    The histogram checks apply only with at least ``min_chars_compared`` characters or
    ``min_words_compared`` words. Short texts still show sampling noise, so the squared distance
    limits grow by ``noise_allowance`` times the expected value for a random text of that length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    min_chars_compared: int = 50
    min_words_compared: int = 40
    noise_allowance: float = 1.5


class LanguageProfile(NamedTuple):
    """A language's character-class and common-word frequencies. The last word bin is "other"."""

    lang: str | None
    char_shares: list[float]
    words: list[str]
    word_shares: list[float]


def fit_language_profiles(
    docs: DataFrame,
    n_common_words: int = 16,
    min_documents: int = 5,
    max_languages: int = 500,
    text_col: str = "text",
    lang_col: str = "lang",
) -> list[LanguageProfile]:
    """Fit a profile for each of the most frequent languages from all its non-blank documents.

    Character frequencies are medians over documents, so they are robust to outliers. Common words
    are the most frequent alphabetic words. Documents with a null language get a profile only if no
    other language has at least ``min_documents`` documents.
    """
    lang = named(lang_col).cast("string").alias("lang")
    text = text_or_empty(text_col).alias("text")
    texts = docs.filter(named(text_col).cast("string").rlike(WORD)).select(lang, text)
    # Round to thousandths so an exact median needs at most 1,001 counters per language and class.
    per_mille = transform(
        _normalize_counts(_char_class_counts(col("text"))), lambda s: F.round(s * 1000)
    )
    medians = array(*(median(col("shares")[i]) for i in range(N_CLASSES)))
    lang_stats = (
        texts.select("lang", explode(array(per_mille)).alias("shares"))
        .groupBy("lang")
        .agg(medians.alias("medians"), F.count("*").alias("n"))
        .filter(col("n") >= min_documents)
        .orderBy(desc("n"), "lang")
        .limit(max_languages)
        .collect()
    )
    lang_stats = [row for row in lang_stats if row.lang is not None] or lang_stats
    langs = [row.lang for row in lang_stats]
    selected_texts = texts.filter(
        col("lang").isNull() if langs == [None] else col("lang").isin(langs)
    )
    counts = _common_word_counts(selected_texts, n_common_words)
    profiles = []
    for row in lang_stats:
        n_words = counts[row.lang].pop("")
        common_counts = counts[row.lang]
        word_counts = [*common_counts.values(), n_words - sum(common_counts.values())]
        profiles.append(
            LanguageProfile(
                row.lang,
                _smoothed_frequencies(row.medians),
                list(common_counts),
                _smoothed_frequencies(word_counts),
            )
        )
    return profiles


def evaluate_quality(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add document-level quality metrics and a ``kept`` flag, replacing same-named columns.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one), ``n_repeat_words`` (words covered by a repeated 8-gram),
    ``char_distance`` and ``word_distance``. ``base_failed`` flags too few words or too many
    repeated ones. ``kept`` also requires both distances to be within their limits.

    A document whose language is null or has no profile is compared with the nearest profile by word
    distance, reported in ``reference_lang``. With no profiles or no words, the distances are null
    and ignored. Null text is treated as empty and fails. Rows, including duplicates, are evaluated
    independently, and empty input gives empty output.
    """
    metrics = bind(
        text_or_empty(text_col),
        lambda text: _compute_metrics(text, named(lang_col), profiles),
    )
    # Wrap the metrics in a generator so a downstream filter on the result does not recompute them.
    metrics_df = docs.select(nest_columns(docs), inline(array(metrics)))
    n_words = col("n_words")
    nearest = col("nearest")

    def is_outlier(
        distance: Column, limit: float, n: Column, min_n: int, n_bins: int
    ) -> Column:
        expected_noise = (n_bins - 1) / (8 * math.log(2)) / greatest(n, lit(1))
        exceeds_limit = distance**2 > limit**2 + rules.noise_allowance * expected_noise
        return (n >= min_n) & coalesce(exceeds_limit, lit(False))

    n_word_bins = max((len(profile.word_shares) for profile in profiles), default=1)
    is_word_outlier = is_outlier(
        nearest.word_distance,
        rules.max_word_distance,
        n_words,
        rules.min_words_compared,
        n_word_bins,
    )
    n_chars = col("n_chars")
    is_char_outlier = is_outlier(
        nearest.char_distance,
        rules.max_char_distance,
        n_chars,
        rules.min_chars_compared,
        N_CLASSES,
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = {
        "base_failed": base_failed,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        "char_distance": nearest.char_distance,
        "word_distance": nearest.word_distance,
        "reference_lang": nearest.lang,
    }
    return unnest_columns(
        metrics_df, {name: col(name) for name in count_cols} | result_cols
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(greatest(_array_sum(terms) / 2, lit(0.0)))


def _compute_metrics(
    text: Column, lang: Column, profiles: list[LanguageProfile]
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_chars": length(text),
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": bind(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        nearest = when(size(words) > 0, _profile_distances(text, words, lang, profiles))
        fields = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(*fields, nearest.alias("nearest"))

    return bind(_words(text), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.words.isin(
                get(sorted_ngrams, i - 1).words, get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return _array_sum(
            transform(starts, lambda s, i: least(s - get(starts, i - 1), width))
        )

    def count_repeated(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda w, i: struct(w.alias("words"), i.alias("start"))
        )
        n_repeated = bind(
            bind(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_repeated).otherwise(
            0
        )

    ngram_pattern = lit(f" (?=({' '.join([WORD] * REPEAT_WINDOW)}))")
    return bind(
        regexp_extract_all(concat_ws(" ", lit(""), words), ngram_pattern, 1),
        count_repeated,
    )


def _profile_distances(
    text: Column, words: Column, lang: Column, profiles: list[LanguageProfile]
) -> Column:
    """Return the distances to the profile for ``lang``, falling back to the nearest profile."""
    all_profiles = literal_array(
        (profile._asdict() for profile in profiles),
        "struct<lang: string, char_shares: array<double>, words: array<string>,"
        " word_shares: array<double>>",
    )
    matching_profiles = F.filter(
        all_profiles, lambda profile: profile.lang == lang.cast("string")
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})

    def compute_distances(doc_features: Column, profile: Column) -> Column:
        def count_occurrences(word: Column) -> Column:
            return size(doc_features.common) - size(
                array_remove(doc_features.common, word)
            )

        counts = bind(
            transform(profile.words, count_occurrences).cast("array<double>"),
            lambda common_counts: array_append(
                common_counts, size(words) - _array_sum(common_counts)
            ),
        )
        return struct(
            jensen_shannon_distance(
                _normalize_counts(counts), profile.word_shares
            ).alias("word_distance"),
            jensen_shannon_distance(doc_features.chars, profile.char_shares).alias(
                "char_distance"
            ),
            profile.lang.alias("lang"),
        )

    common_words = F.filter(words, lambda word: word.isin(vocabulary))
    doc_features = struct(
        _normalize_counts(_char_class_counts(text)).alias("chars"),
        common_words.alias("common"),
    )
    candidates = when(size(matching_profiles) > 0, matching_profiles).otherwise(
        all_profiles
    )
    return bind(
        doc_features,
        lambda doc: array_min(
            transform(candidates, lambda p: compute_distances(doc, p))
        ),
    )


def _common_word_counts(
    texts: DataFrame, n_common_words: int
) -> dict[str | None, dict[str, int]]:
    """Return the top word counts per language, with the total word count under the key ``""``."""
    word = col("word")
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    # Emit each text's total under an empty-string sentinel, so only alphabetic words are shuffled.
    top_words = (
        texts.select("lang", _words(col("text")).alias("words"))
        .withColumn("n_words", size("words"))
        .select("lang", "n_words", explode(array_append("words", "")).alias("word"))
        .filter(word.rlike(r"^[\p{L}\p{M}]*\z"))
        .groupBy("lang", "word")
        .agg(F.sum(when(word == "", col("n_words")).otherwise(1)).alias("n"))
        .withColumn("rank", rank)
        .filter(col("rank") <= n_common_words + 1)
    )
    counts: dict[str | None, dict[str, int]] = {}
    for row in sorted(top_words.collect(), key=lambda row: row.rank):
        counts.setdefault(row.lang, {})[row.word] = row.n
    return counts


def _char_class_counts(text: Column) -> Column:
    """Count characters per class. Spaces and a-z are stripped first to reduce regex scanning."""

    def count_classes(remaining: Column) -> Column:
        n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        patterns = (*RARER_CLASSES, rf"[^\s{''.join(RARER_CLASSES)}]")
        n_whitespace = n_spaces + regexp_count(remaining, lit(r"\s"))
        non_lowercase_counts = array(
            n_whitespace,
            *(regexp_count(remaining, lit(pattern)) for pattern in patterns),
        )
        return bind(
            non_lowercase_counts,
            lambda n: concat(array(length(text) - _array_sum(n)), n),
        )

    # Listing the characters explicitly uses a lookup table; a range would be tested sequentially.
    remaining = regexp_replace(text, f"[ {string.ascii_lowercase}]+", "")
    return bind(regexp_replace(remaining, r"\p{Ll}+", ""), count_classes)


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return bind(
            _array_sum(values), lambda n: transform(values, lambda v: try_divide(v, n))
        )

    return bind(counts, divide_by_sum)


def _smoothed_frequencies(counts: list[float]) -> list[float]:
    return [(count + 0.5) / (sum(counts) + 0.5 * len(counts)) for count in counts]
