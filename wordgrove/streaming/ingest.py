"""Keep a labelled table up to date as CSV files are uploaded.

Only the latest upload for each file name is kept, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from wordgrove.operators.uploads import validate_records, split_records
from wordgrove.sources.merged_tables import MergedTables, Tables
from wordgrove.sources.scratch import materialize
from wordgrove.streaming.sinks import start_merge_stream

# Include the chunk number in the join key so that a large file is spread across many tasks.
_CHUNK_KEYS = ["file_id", "chunk_no"]
_SCHEMAS = {
    "files": (
        "file_name string, uploaded_at timestamp, file_id bigint, n_kept bigint, "
        "n_positive bigint, n_rejected bigint, last_chunk int"
    ),
    "labelled": "file_id bigint, chunk_no int, book_title string, should_read int",
    "rejected": "file_id bigint, chunk_no int, record string, verdict string",
}


def start_ingestion_stream(
    uploads: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Parse each upload and merge its records, replacing those of the upload it supersedes."""
    sink = MergedTables(
        uploads.sparkSession, location, _SCHEMAS, _drop_superseded_uploads
    )

    def parse_batch(batch: DataFrame) -> Tables:
        records = validate_records(split_records(batch, keep_chunk_no=True))
        return _split_records_into_tables(materialize(records, "records"))

    return start_merge_stream(uploads, parse_batch, sink, every)


def read_ingested(spark: SparkSession, location: str) -> Tables:
    """Read the latest ``files`` with their counts and ``labelled`` and ``rejected`` records."""
    tables = MergedTables(spark, location, _SCHEMAS, _drop_superseded_uploads).read()
    return {name: df.drop("chunk_no", "last_chunk") for name, df in tables.items()}


def _split_records_into_tables(records: DataFrame) -> Tables:
    is_valid = col("verdict") == "kept"
    files = records.groupBy("file_name", "uploaded_at", "file_id").agg(
        count_if(is_valid).alias("n_kept"),
        count_if(col("should_read") == 1).alias("n_positive"),
        count_if(~is_valid).alias("n_rejected"),
        F.max("chunk_no").alias("last_chunk"),
    )
    return {
        "files": files,
        "labelled": records.filter(is_valid).select(
            *_CHUNK_KEYS, "book_title", "should_read"
        ),
        "rejected": records.filter(~is_valid).select(*_CHUNK_KEYS, "record", "verdict"),
    }


def _drop_superseded_uploads(tables: Tables) -> Tables:
    upload = struct(*tables["files"].columns[1:])
    latest = tables["files"].groupBy("file_name").agg(F.max(upload).alias("upload"))
    files = latest.select("file_name", "upload.*")
    chunks = files.withColumn("chunk_no", explode(sequence(lit(0), "last_chunk")))
    return {
        "files": files,
        "labelled": tables["labelled"].join(chunks, _CHUNK_KEYS, "left_semi"),
        "rejected": tables["rejected"].join(chunks, _CHUNK_KEYS, "left_semi"),
    }
