"""Bucketed scratch tables that avoid reshuffling for repeated joins on the same key."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wordgrove.llm.spreading import get_shuffle_partitions
from wordgrove.sources.scratch import scratch_path

_WRITE_SETTINGS = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Skip sorting by bucket unless a task encounters a second bucket.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def materialize_bucketed(df: DataFrame, bucket_col: str, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch space, one bucket per shuffle partition, and read it back.

    Spark only reads bucketing metadata from a catalog, so the files are registered as an external
    table in the current database until the result is resolved. Dropping the table keeps the files.
    """
    spark = df.sparkSession
    n_buckets = get_shuffle_partitions(df)
    table_name = f"wordgrove_{uuid.uuid4().hex}"
    path = scratch_path(spark, purpose)
    writer = df.repartition(n_buckets, bucket_col).write.bucketBy(n_buckets, bucket_col)
    try:
        with _override_write_settings(spark):
            writer.saveAsTable(table_name, format="parquet", path=path)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _override_write_settings(spark: SparkSession):
    original_conf = {key: spark.conf.get(key) for key in _WRITE_SETTINGS}
    for key, value in _WRITE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        # Restore only the settings this thread changed, since other threads may run concurrently.
        for key, value in original_conf.items() - _WRITE_SETTINGS.items():
            spark.conf.set(key, value)
