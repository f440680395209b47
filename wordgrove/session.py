"""Helpers for creating tuned Spark sessions. The library itself works with any session."""

from pyspark.sql import SparkSession


def session_builder() -> SparkSession.Builder:
    """Return a builder tuned for many short queries; ``spark-submit`` supplies cluster settings."""
    return (
        SparkSession.Builder()
        .appName("wordgrove")
        .config("spark.ui.enabled", "false")
        # Capturing the Python call site of each expression dominates plan construction time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Boosting reuses the same plans for each tree, and they overflow the default codegen cache.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
    )


def create_iterative_session(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Create a session on the same cluster for iterative jobs with known partitioning.

    These jobs run hundreds of similar passes, each faster to execute than to replan and explain.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(n_partitions))
    session.conf.set("spark.sql.constraintPropagation.enabled", "false")
    session.conf.set("spark.sql.ui.explainMode", "simple")
    return session
