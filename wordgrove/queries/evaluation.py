"""Queries that evaluate and compare the saved models on labelled data."""

from pyspark.sql import DataFrame, SparkSession

from wordgrove.operators import curves, diagnostics
from wordgrove.operators.cleaning import (
    RATED_TEST_ROWS_LAYOUT,
    TEST_ROWS_LAYOUT,
    nullify_invalid_rows,
)
from wordgrove.operators.scoring import Scorer
from wordgrove.plans import evaluation
from wordgrove.queries.inputs import (
    current_models,
    read_test_text_counts,
    read_upload_records,
    read_valid_test_rows,
)
from wordgrove.settings import BOOSTED, FOREST
from wordgrove.sources.model_store import load_catalog
from wordgrove.sources.scratch import scratch_path
from wordgrove.sources.tables import read_table


def evaluate_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the current random forest on each test file."""
    return _evaluate_test_files(spark, sf_dir, FOREST)


def evaluate_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the current boosted trees on each test file, using rows with a numeric rating."""
    return _evaluate_test_files(spark, sf_dir, BOOSTED)


def evaluate_rating_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate both current models on each uploaded CSV file."""
    records = read_upload_records(spark, sf_dir)
    output = scratch_path(spark, "evaluation")
    return evaluation.evaluate_uploads(records, load_catalog(spark, sf_dir), output)[
        "metrics"
    ]


def sampled_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate both current models' metrics from a 30% sample of the ratings."""
    ratings = read_table(spark, sf_dir, "book_ratings")
    return evaluation.evaluate_sample(ratings, load_catalog(spark, sf_dir))


def rank_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every saved model on all test rows and rank the models by F1."""
    scorer = Scorer.every_model(load_catalog(spark, sf_dir))
    return diagnostics.rank_models(read_test_text_counts(spark, sf_dir), scorer)


def compare_forest_and_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per test file that both, one or neither current model classifies correctly."""
    test_df = nullify_invalid_rows(
        read_table(spark, sf_dir, "test_rows"), TEST_ROWS_LAYOUT, ["test_id"]
    )
    return diagnostics.compare_model_kinds(
        test_df, current_models(spark, sf_dir), ["test_id"]
    )


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the current models at decision thresholds from 5% to 95%."""
    text_counts = read_test_text_counts(spark, sf_dir)
    return diagnostics.sweep_thresholds(text_counts, current_models(spark, sf_dir))


def ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each current model's ROC AUC and average precision on the test rows."""
    text_counts = read_test_text_counts(spark, sf_dir)
    return diagnostics.ranking_quality(text_counts, current_models(spark, sf_dir))


def most_misclassified_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most frequently misclassified test titles for each current model."""
    text_counts = read_test_text_counts(spark, sf_dir)
    misclassified_df = diagnostics.get_most_misclassified_texts(
        text_counts, current_models(spark, sf_dir)
    )
    return misclassified_df.withColumnRenamed("text", "book_title")


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of predicted probability per current model and true class."""
    test_df = read_valid_test_rows(spark, sf_dir)
    return diagnostics.score_quantiles(
        test_df, TEST_ROWS_LAYOUT, current_models(spark, sf_dir)
    )


def leaf_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the test row count and label distribution for each leaf of the current models."""
    return diagnostics.count_rows_per_leaf(
        read_test_text_counts(spark, sf_dir), load_catalog(spark, sf_dir)
    )


def stale_model_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each model's splits and test predictions that the latest vocabulary would change."""
    return diagnostics.check_model_staleness(
        read_test_text_counts(spark, sf_dir), load_catalog(spark, sf_dir)
    )


def forest_size_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the current random forest's test accuracy by number of trees."""
    return curves.forest_size_curve(
        read_test_text_counts(spark, sf_dir), load_catalog(spark, sf_dir)
    )


def forest_depth_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the current random forest's test accuracy by tree depth."""
    return curves.forest_depth_curve(
        read_test_text_counts(spark, sf_dir), load_catalog(spark, sf_dir)
    )


def boosted_loss_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the current boosted trees' test loss per iteration and flag the best iteration."""
    return curves.boosting_curve(
        read_test_text_counts(spark, sf_dir), load_catalog(spark, sf_dir)
    )


def _evaluate_test_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    test_df = read_table(spark, folder, "test_rows")
    catalog = load_catalog(spark, folder)
    layout = evaluation.get_test_layout(RATED_TEST_ROWS_LAYOUT, kind)
    output = scratch_path(spark, "evaluation")
    return evaluation.evaluate_model(
        test_df, catalog, kind, output, layout, ["test_id"]
    )["metrics"]
