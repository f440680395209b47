"""Queries that compute metrics from the labels and predictions of past evaluation runs."""

from pyspark.sql import DataFrame, SparkSession

from wordgrove.operators import metrics
from wordgrove.sources.tables import read_table


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 2x2 confusion matrix for each run, one row per cell."""
    return metrics.confusion_matrix(
        _count_outcomes_by_run(spark, sf_dir), "should_read"
    )


def binary_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return confusion matrix counts, accuracy, precision, recall and F1 for each run."""
    return metrics.binary_metrics(_count_outcomes_by_run(spark, sf_dir))


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-class metrics, accuracy, and macro and weighted averages for each run."""
    return metrics.classification_report(_count_outcomes_by_run(spark, sf_dir))


def metrics_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return accuracy, precision, recall and F1 for each run in long format."""
    return metrics.metrics_table(_count_outcomes_by_run(spark, sf_dir))


def _count_outcomes_by_run(spark: SparkSession, folder: str) -> DataFrame:
    label_pairs = read_table(spark, folder, "label_pairs")
    return metrics.outcome_counts(label_pairs, "should_read", by=["run_id"])
