"""Queries that clean, sample, split, import and export labelled rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordgrove.operators import cleaning, forms, sampling, uploads
from wordgrove.plans import corpus
from wordgrove.queries.inputs import (
    read_indexed_clean_ratings,
    read_upload_records,
    read_valid_test_rows,
)
from wordgrove.sources.scratch import scratch_path
from wordgrove.sources.tables import read_table


def prepare_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a 30% test sample and save the feature model; return the saved vocabulary."""
    ratings = read_table(spark, sf_dir, "book_ratings")
    stop_words = read_table(spark, sf_dir, "stop_words")
    return corpus.prepare_corpus(
        ratings, scratch_path(spark, "corpus"), stop_words
    ).vocabulary


def clean_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training set: complete ratings labelled 0 or 1, with numbers cast to double."""
    cleaned = cleaning.clean(read_table(spark, sf_dir, "book_ratings"))
    return cleaned.withColumn("should_read", col("should_read").cast("double"))


def cleaning_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected ratings by reason and valid ratings by class."""
    ratings = read_table(spark, sf_dir, "book_ratings")
    return corpus.audit_cleaning(ratings, scratch_path(spark, "cleaning"))


def union_labelled_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the cleaned ratings and valid test rows into one training set, keeping duplicates."""
    sources = {
        "book_ratings": read_indexed_clean_ratings(spark, sf_dir),
        "test_rows": read_valid_test_rows(spark, sf_dir),
    }
    return cleaning.union_sources(sources, ["book_title", "should_read"])


def sample_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a seeded 30% sample of the cleaned ratings."""
    sampled = sampling.sample(read_indexed_clean_ratings(spark, sf_dir), "row_id")
    return sampled.select("row_id", "book_title", "should_read")


def split_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each cleaned rating to train or test in two 70/30 splits: by row and by title."""
    return read_indexed_clean_ratings(spark, sf_dir).select(
        "row_id",
        sampling.side("row_id").alias("side_by_row"),
        sampling.side("book_title").alias("side_by_title"),
    )


def export_ratings_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all ratings to CSV with a leading index column, then read them back."""
    ratings = read_table(spark, sf_dir, "book_ratings")
    return corpus.export_csv(ratings, scratch_path(spark, "ratings-csv"), "row_id")


def read_rating_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the well-formed records from all uploaded CSV files into one typed table."""
    records = read_upload_records(spark, sf_dir)
    return corpus.import_uploads(records, scratch_path(spark, "uploads"))["ratings"]


def infer_file_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the column names and inferred types of each uploaded CSV file."""
    return uploads.infer_schemas(read_upload_records(spark, sf_dir))


def validate_train_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training request's parsed hyperparameters and validation error, if any."""
    return forms.validate_forms(read_table(spark, sf_dir, "train_requests")).drop(
        "submitted_at"
    )
