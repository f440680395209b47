"""Schemas and batch and streaming readers for the service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordgrove.sources import filesystem
from wordgrove.sources.small_tables import create_literal_table

SCHEMAS = {
    "book_ratings": (
        "row_id bigint, reader_id bigint, book_title string, book_author string, "
        "book_rating string, should_read string"
    ),
    "test_rows": (
        "test_id bigint, row_no int, book_title string, book_rating string, should_read string"
    ),
    "rating_files": "file_id bigint, file_name string, uploaded_at timestamp, csv_text string",
    "title_requests": (
        "request_id bigint, requested_at timestamp, model_kind string, book_title string"
    ),
    "train_requests": (
        "form_id bigint, submitted_at timestamp, model_kind string, num_trees string, "
        "max_iter string, max_depth string, impurity string, step_size string"
    ),
    "label_pairs": "run_id bigint, should_read double, prediction double",
    "model_dumps": "dump_id bigint, model_kind string, dump_text string",
    "stop_words": "word string",
    "saved_terms": "vocab_id bigint, term_index int, term string",
    "saved_models": (
        "model_id bigint, model_kind string, vocab_id bigint, saved_at timestamp, "
        "tree_weights array<double>, separator string"
    ),
    "saved_nodes": (
        "model_id bigint, tree_no int, node_no int, prediction double, impurity double, "
        "impurity_stats array<double>, raw_count bigint, gain double, left_child int, "
        "right_child int, feature_index int, thresholds array<double>"
    ),
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

MIN_SPREAD_BYTES = 2**20
MAX_SPREAD_BYTES = 128 * 2**20


def get_table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def read_repartitioned_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning if needed to parallelize expensive per-row work."""
    return repartition_if_single_file(
        read_table(spark, folder, name), get_table_path(folder, name)
    )


def repartition_if_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the source is a single, moderately sized Parquet file.

    Such a file often has one row group and is read by a single task. Other tables are not shuffled.
    """
    spark = df.sparkSession
    size_bytes = (
        filesystem.size_in_bytes(spark, path) if filesystem.is_file(spark, path) else 0
    )
    if MIN_SPREAD_BYTES <= size_bytes <= MAX_SPREAD_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files at a path as a stream."""
    if filesystem.is_file(spark, path):
        # The file source rejects a single-file path but accepts a glob matching only that file.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream, with its declared schema."""
    return stream_files(spark, get_table_path(folder, name), SCHEMAS[name])


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``position``, ``name``, ``type`` and ``nullable``."""
    fields = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema)
    ]
    schema = "position int, name string, type string, nullable boolean"
    return create_literal_table(df.sparkSession, schema, fields)
