"""Queries for tokens, term counts, vocabularies and count vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, asc_nulls_last, col, count, lit

from wordgrove.functions.text import join_words
from wordgrove.functions.times import utc_day
from wordgrove.functions.vectors import format_term_counts
from wordgrove.operators import sampling, sketches, vocabulary, words
from wordgrove.operators.features import FeatureModel
from wordgrove.queries.inputs import (
    read_indexed_clean_ratings,
    read_rating_text_counts,
    read_latest_vocabulary,
    read_valid_test_rows,
)
from wordgrove.settings import VocabularySettings
from wordgrove.sources.model_store import load_features, save_features
from wordgrove.sources.scratch import scratch_path
from wordgrove.sources.tables import read_repartitioned_table, read_table

PREVIEW_ROWS = 20


def tokenize_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each rating's title into lowercase word tokens."""
    tokenized_df = words.tokenize(
        read_table(spark, sf_dir, "book_ratings"), "book_title"
    )
    return tokenized_df.select(
        "row_id",
        join_words(col("words")).alias("words"),
        array_size("words").alias("n_tokens"),
    )


def remove_stop_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove stop words from each rating's tokens, preserving order and duplicates."""
    tokenized_df = words.tokenize(
        read_table(spark, sf_dir, "book_ratings"), "book_title"
    )
    return words.remove_stop_words(
        tokenized_df, read_table(spark, sf_dir, "stop_words")
    ).select(
        "row_id",
        join_words(col("filtered")).alias("filtered"),
        (array_size("words") - array_size("filtered")).alias("n_removed"),
    )


def term_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count terms in the clean ratings and check each against a ``min_df`` of 100 and of 0.1%."""
    n_rows = read_indexed_clean_ratings(spark, sf_dir).agg(count("*")).scalar()
    return vocabulary.count_terms(read_rating_text_counts(spark, sf_dir)).withColumns(
        {
            "meets_count": vocabulary.meets_min_df(100, n_rows),
            "meets_share": vocabulary.meets_min_df(0.001, n_rows),
        }
    )


def vocabulary_without_stop_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a vocabulary on the ratings, excluding stop words."""
    stop_words_df = read_table(spark, sf_dir, "stop_words")
    return vocabulary.fit_vocabulary(
        read_rating_text_counts(spark, sf_dir), excluded=stop_words_df
    )


def document_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a vocabulary on long documents, which have enough terms to reach the size limit."""
    docs_df = read_repartitioned_table(spark, sf_dir, "documents").filter(
        col("text").isNotNull()
    )
    # Long texts are rarely duplicated, so skip grouping by text and give each a count of 1.
    counts_df = docs_df.select(
        "text", lit(1).alias("n_rows"), lit(0).alias("n_positive")
    )
    return vocabulary.fit_vocabulary(counts_df, VocabularySettings(min_df=5))


def vocabulary_refit_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which terms a refit on the current ratings would add, remove or reindex."""
    refit_df = vocabulary.select_vocabulary(read_rating_text_counts(spark, sf_dir))
    return vocabulary.compare_vocabularies(
        read_latest_vocabulary(spark, sf_dir), refit_df
    )


def vocabulary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved vocabulary's coverage of requested titles per UTC day."""
    requests_df = read_table(spark, sf_dir, "title_requests").filter(
        col("book_title").isNotNull()
    )
    tokenized_df = words.tokenize(
        requests_df.dropDuplicates(["request_id"]), "book_title"
    )
    day = utc_day(col("requested_at")).alias("request_day")
    daily_df = words.compute_vocabulary_coverage(
        tokenized_df, [day], read_latest_vocabulary(spark, sf_dir)
    )
    return daily_df.withColumnRenamed("n_texts", "n_requests")


def count_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the saved vocabulary's terms in each rating, returning one row per nonzero count."""
    tokenized_df = words.tokenize(
        read_repartitioned_table(spark, sf_dir, "book_ratings"), "book_title"
    )
    return words.count_known_terms(
        tokenized_df, ["row_id"], read_latest_vocabulary(spark, sf_dir)
    )


def feature_model_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the feature model on the ratings, save and load it, and apply it to the test titles."""
    terms_df = vocabulary.fit_vocabulary(read_rating_text_counts(spark, sf_dir))
    fitted_model = FeatureModel.from_tables(
        terms_df, read_table(spark, sf_dir, "stop_words")
    )
    location = scratch_path(spark, "features")
    save_features(spark, fitted_model, location, "book_title")

    loaded_model = load_features(spark, location)
    titles_df = (
        read_table(spark, sf_dir, "test_rows").select("book_title").dropna().distinct()
    )
    return loaded_model.transform(titles_df, "book_title").select(
        "book_title",
        join_words(col("words")).alias("words"),
        join_words(col("filtered")).alias("filtered"),
        format_term_counts(col("features")).alias("features"),
        lit(len(loaded_model.terms)).alias("n_features"),
    )


def preview_test_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the tokens and features of the first valid test rows before evaluation."""
    sort_cols = ["test_id", asc_nulls_last("row_no"), "book_title", "should_read"]
    valid_df = read_valid_test_rows(spark, sf_dir).drop("book_rating")
    preview_df = sampling.first_rows(valid_df, sort_cols, PREVIEW_ROWS)
    features_df = load_features(spark, sf_dir).transform(preview_df, "book_title")
    return features_df.select(
        *preview_df.columns,
        join_words(col("words")).alias("words"),
        format_term_counts(col("features")).alias("features"),
    )


def term_split_impurity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute class impurity before and after splitting on each vocabulary term."""
    return vocabulary.compute_split_impurity(read_rating_text_counts(spark, sf_dir))


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use a sketch to find terms that account for at least 0.1% of all tokens."""
    return sketches.estimate_frequent_terms(
        read_indexed_clean_ratings(spark, sf_dir), "book_title"
    )


def approx_corpus_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows and tokens and estimate distinct titles and terms, per class and overall."""
    sizes_df = sketches.estimate_corpus_size(read_indexed_clean_ratings(spark, sf_dir))
    return sizes_df.withColumnRenamed("distinct_texts", "distinct_titles")
