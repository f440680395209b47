"""Input readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from wordgrove.operators.catalog import get_latest_vocabulary
from wordgrove.operators.cleaning import TEST_ROWS_LAYOUT, clean, aggregate_text_counts
from wordgrove.operators.scoring import Scorer
from wordgrove.operators.uploads import split_records
from wordgrove.sources.model_store import load_catalog
from wordgrove.sources.tables import read_table


def read_indexed_clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the ratings, keeping the ``row_id`` column."""
    return clean(read_table(spark, folder, "book_ratings"), keep_index=True)


def read_rating_text_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return class counts for each distinct title in the cleaned ratings."""
    return aggregate_text_counts(read_indexed_clean_ratings(spark, folder))


def read_valid_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the test rows that have a title, a rating and a label of 0 or 1."""
    return clean(
        read_table(spark, folder, "test_rows"), TEST_ROWS_LAYOUT, keep_index=True
    )


def read_test_text_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return class counts for each distinct title in the valid test rows."""
    return aggregate_text_counts(read_valid_test_rows(spark, folder), TEST_ROWS_LAYOUT)


def read_upload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the uploaded CSV files and parse them into records and fields."""
    return split_records(read_table(spark, folder, "rating_files"))


def read_latest_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest saved vocabulary."""
    return get_latest_vocabulary(read_table(spark, folder, "saved_terms"))


def current_models(spark: SparkSession, folder: str) -> Scorer:
    """Return a scorer for the current random forest and gradient-boosted trees (GBT) models."""
    return Scorer.current(load_catalog(spark, folder))
