"""Queries that score titles with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordgrove.operators import diagnostics
from wordgrove.plans import answer_table, prediction
from wordgrove.queries.inputs import current_models
from wordgrove.settings import BOOSTED, FOREST
from wordgrove.sources.model_store import load_catalog
from wordgrove.sources.scratch import scratch_path
from wordgrove.sources.tables import read_repartitioned_table, read_table


def predict_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each random forest request with the current model."""
    requests = read_table(spark, sf_dir, "title_requests")
    return prediction.predict_requests(requests, load_catalog(spark, sf_dir), FOREST)


def predict_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each gradient-boosted trees (GBT) request with the current model."""
    requests = read_table(spark, sf_dir, "title_requests")
    return prediction.predict_requests(requests, load_catalog(spark, sf_dir), BOOSTED)


def predict_with_model_in_force(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each request with the latest saved model as of the request time."""
    requests = read_table(spark, sf_dir, "title_requests")
    return prediction.replay_requests(requests, load_catalog(spark, sf_dir))


def score_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw score, probability and prediction of both current models for every rating."""
    titles = read_repartitioned_table(spark, sf_dir, "book_ratings").select(
        "row_id", "book_title"
    )
    scorer = current_models(spark, sf_dir)
    scored = scorer.score_side_by_side(titles, "book_title", diagnostics.KIND_PREFIXES)
    return scored.drop("book_title")


def explain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the title terms that affected each request's decision paths, with tree counts."""
    requests = read_table(spark, sf_dir, "title_requests").filter(
        col("book_title").isNotNull()
    )
    return diagnostics.count_decision_path_terms(
        requests.dropDuplicates(["request_id"]),
        "request_id",
        "book_title",
        load_catalog(spark, sf_dir),
    )


def upsert_title_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the answer table from past requests, upsert the last day, and return the table."""
    requests = read_table(spark, sf_dir, "title_requests")
    catalog = load_catalog(spark, sf_dir)
    path = scratch_path(spark, "title-answers")
    for batch in answer_table.split_off_last_day(requests):
        answer_table.upsert_requests(batch, catalog, path)
    return answer_table.read_answers(spark, path)
