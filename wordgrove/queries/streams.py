"""Queries that run a streaming job over a table's files and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from wordgrove.sources.model_store import load_catalog
from wordgrove.sources.scratch import scratch_path
from wordgrove.sources.tables import stream_table
from wordgrove.streaming import answers, hourly, ingest, running_metrics, term_counts


def stream_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every streamed request, including duplicate deliveries."""
    requests = stream_table(spark, sf_dir, "title_requests")
    path = scratch_path(spark, "answers")
    answers.start_scoring_stream(
        requests, load_catalog(spark, sf_dir), path
    ).awaitTermination()
    return answers.read_answers(spark, path)


def stream_hourly_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count predictions per model kind and UTC hour, deduplicating requests."""
    requests = stream_table(spark, sf_dir, "title_requests")
    path = scratch_path(spark, "hours")
    catalog = load_catalog(spark, sf_dir)
    hourly.start_counting_answers(requests, catalog, path).awaitTermination()
    return hourly.read_hours(spark, path)


def stream_evaluate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running metrics per test file for both current models."""
    test_rows = stream_table(spark, sf_dir, "test_rows")
    path = scratch_path(spark, "metrics")
    running_metrics.start_evaluating(
        test_rows, load_catalog(spark, sf_dir), path
    ).awaitTermination()
    return running_metrics.read_metrics(spark, path)


def stream_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the vocabulary from term counts updated incrementally from the ratings stream."""
    ratings = stream_table(spark, sf_dir, "book_ratings")
    path = scratch_path(spark, "terms")
    term_counts.start_term_count_stream(ratings, path).awaitTermination()
    return term_counts.read_vocabulary(spark, path)


def stream_ingest_rating_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest uploads and return the latest per file name, with valid and rejected record counts."""
    uploads = stream_table(spark, sf_dir, "rating_files")
    path = scratch_path(spark, "ingested")
    ingest.start_ingestion_stream(uploads, path).awaitTermination()
    return ingest.read_ingested(spark, path)["files"].drop("uploaded_at")
