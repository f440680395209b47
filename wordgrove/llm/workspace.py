"""Materialize intermediate tables between the steps of a corpus job to bound disk usage."""

from __future__ import annotations

from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from wordgrove.sources.scratch import materialize, temporary

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ExitStack):
    """Context manager for temporary tables in the shared checkpoint directory.

    Losing an executor requires recomputing at most one step. Once a table is written, its upstream
    shuffle files are no longer needed, so Spark is configured to delete them immediately instead
    of waiting for garbage collection.
    """

    def table(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a temporary table and read it back. The table is deleted on exit."""
        with _shuffle_cleanup_enabled(df.sparkSession):
            return self.enter_context(temporary(df, label))


def keep(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` like :meth:`Workspace.table`, but retain it after the context exits."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, label)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession):
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        # With concurrent threads, only one that saw cleanup disabled on entry restores the setting.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
