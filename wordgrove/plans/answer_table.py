"""A stored table of the latest prediction per title, upserted from batches of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, timestamp_seconds, unix_date

from wordgrove.functions.times import DAY_SECONDS, utc_day
from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.ledger import (
    LEDGER_SCHEMA,
    build_ledger_entries,
    filter_new_requests,
)
from wordgrove.plans.prediction import predict_as_of
from wordgrove.sources.merged_tables import MergedTables, Tables
from wordgrove.sources.scratch import materialize, scratch_scope

_MERGE_KEYS = ["model_kind", "book_title"]
_SCHEMAS = {
    "answers": (
        "model_kind string, book_title string, n_requests bigint, first_at timestamp, "
        "last_at timestamp, model_id bigint, answer string"
    ),
    "counted": LEDGER_SCHEMA,
}


def upsert_requests(requests: DataFrame, catalog: ModelCatalog, location: str) -> None:
    """Upsert a batch of requests, inserting new titles and updating existing ones.

    Requests are deduplicated across batches, so a batch can safely be reapplied, even with
    additional rows.
    """
    spark = requests.sparkSession
    target_tables = MergedTables(spark, location, _SCHEMAS, _fold)
    valid_requests = requests.filter(col("book_title").isNotNull())
    with scratch_scope(spark):
        new_requests = materialize(
            filter_new_requests(valid_requests, target_tables.read()["counted"]),
            "new-requests",
        )
        title_stats = new_requests.groupBy(*_MERGE_KEYS).agg(
            count("*").alias("n_requests"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        predictions = predict_as_of(title_stats, catalog, "last_at")
        changes = {
            "answers": predictions.select(*title_stats.columns, "model_id", "answer"),
            "counted": build_ledger_entries(new_requests),
        }
        target_tables.merge(changes)


def split_off_last_day(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into those before and on the last UTC day, allowing predicate pushdown."""
    requested_at = col("requested_at")
    last_day = requests.agg(unix_date(utc_day(F.max(requested_at)))).first()[0] or 0
    midnight = timestamp_seconds(lit(last_day * DAY_SECONDS))
    return requests.filter(requested_at < midnight), requests.filter(
        requested_at >= midnight
    )


def read_answers(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per model kind and title, with the prediction as of its latest request."""
    return MergedTables(spark, location, _SCHEMAS, _fold).read()["answers"]


def _fold(tables: Tables) -> Tables:
    answers = (
        tables["answers"]
        .groupBy(*_MERGE_KEYS)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.min("first_at").alias("first_at"),
            F.max(struct("last_at", "model_id", "answer")).alias("latest"),
        )
    )
    return {
        **tables,
        "answers": answers.select(*_MERGE_KEYS, "n_requests", "first_at", "latest.*"),
    }
