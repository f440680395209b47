"""Sub-commands for the streaming jobs, which watch a folder of Parquet files."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from wordgrove.cli.options import (
    MODELS,
    OUTPUT,
    VOCABULARY,
    command,
    option,
    read_models,
    vocabulary_settings,
)
from wordgrove.operators.cleaning import RATINGS_LAYOUT
from wordgrove.operators.features import FeatureModel
from wordgrove.sources.model_store import save_features
from wordgrove.sources.tables import SCHEMAS, stream_files
from wordgrove.streaming import (
    answers,
    hourly,
    ingest,
    running_metrics,
    service,
    term_counts,
)

_STREAM = [
    *option("input", "the folder in which Parquet files arrive"),
    *OUTPUT,
    *option(
        "--every", 'keep running at an interval such as "1 minute"; else catch up once'
    ),
    *option("--files-per-batch", "the most files in one micro-batch", type=int),
]


def _read_input_stream(
    spark: SparkSession, options: Namespace, table_name: str
) -> DataFrame:
    return stream_files(
        spark, options.input, SCHEMAS[table_name], options.files_per_batch
    )


@command(_STREAM, MODELS)
def stream_answers(spark: SparkSession, options: Namespace) -> None:
    """Score title requests as they arrive."""
    requests = _read_input_stream(spark, options, "title_requests")
    catalog = read_models(spark, options)
    answers.start_scoring_stream(
        requests, catalog, options.output, options.every
    ).awaitTermination()
    answers.read_answers(spark, options.output).show()


@command(_STREAM, MODELS)
def stream_hourly(spark: SparkSession, options: Namespace) -> None:
    """Count predictions per model type and hour as title requests arrive."""
    requests = _read_input_stream(spark, options, "title_requests")
    catalog = read_models(spark, options)
    query = hourly.start_counting_answers(
        requests, catalog, options.output, options.every
    )
    query.awaitTermination()
    hourly.read_hours(spark, options.output).orderBy(
        "hour_start", ascending=False
    ).show()


@command(_STREAM, MODELS)
def stream_metrics(spark: SparkSession, options: Namespace) -> None:
    """Update the saved models' metrics per test file as labelled rows arrive."""
    test_df = _read_input_stream(spark, options, "test_rows")
    catalog = read_models(spark, options)
    query = running_metrics.start_evaluating(
        test_df, catalog, options.output, options.every
    )
    query.awaitTermination()
    running_metrics.read_metrics(spark, options.output).show()


@command(
    _STREAM,
    VOCABULARY,
    option("--features", "where to save the refitted feature model"),
)
def stream_terms(spark: SparkSession, options: Namespace) -> None:
    """Update term counts incrementally as ratings arrive."""
    ratings = _read_input_stream(spark, options, "book_ratings")
    settings = vocabulary_settings(options)
    term_counts.start_term_count_stream(
        ratings, options.output, separator=settings.separator, every=options.every
    ).awaitTermination()
    vocabulary = term_counts.read_vocabulary(spark, options.output, settings)
    vocabulary.show()
    if options.features:
        feature_model = FeatureModel.from_tables(
            vocabulary, separator=settings.separator
        )
        save_features(spark, feature_model, options.features, RATINGS_LAYOUT.text)


@command(_STREAM)
def stream_uploads(spark: SparkSession, options: Namespace) -> None:
    """Ingest CSV uploads into a labelled table as they arrive."""
    uploads = _read_input_stream(spark, options, "rating_files")
    ingest.start_ingestion_stream(
        uploads, options.output, options.every
    ).awaitTermination()
    ingest.read_ingested(spark, options.output)["files"].show()


@command(
    _STREAM,
    MODELS,
    option("--forms", "the folder in which training forms arrive", required=True),
    option("--ratings", "the Parquet table to train on", required=True),
)
def serve(spark: SparkSession, options: Namespace) -> None:
    """Score title requests, retraining and swapping models as valid training requests arrive."""
    service.seed_registry(read_models(spark, options), options.output)
    spark.streams.resetTerminated()
    retraining_query = service.start_retraining_stream(
        stream_files(spark, options.forms, SCHEMAS["train_requests"]),
        lambda: spark.read.parquet(options.ratings),
        options.output,
        options.every,
    )
    requests = _read_input_stream(spark, options, "title_requests")
    if options.every:
        service.start_serving_stream(requests, options.output, options.every)
        spark.streams.awaitAnyTermination()
    else:
        retraining_query.awaitTermination()
        service.start_serving_stream(requests, options.output).awaitTermination()
        service.read_served_answers(spark, options.output).show()


COMMANDS = (
    stream_answers,
    stream_hourly,
    stream_metrics,
    stream_terms,
    stream_uploads,
    serve,
)
