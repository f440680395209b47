"""Count each model's answers per hour, handling late and duplicate requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from wordgrove.functions.times import utc_hour
from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.ledger import (
    LEDGER_SCHEMA,
    build_ledger_entries,
    filter_new_requests,
)
from wordgrove.operators.scoring import Scorer
from wordgrove.sources.merged_tables import MergedTables, Tables
from wordgrove.sources.scratch import materialize
from wordgrove.streaming.sinks import start_merge_stream

_COUNT_COLUMNS = ("n_requests", "n_positive", "n_negative", "n_unanswered")
_SCHEMAS = {
    "hours": "hour_start timestamp, model_kind string, "
    + ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
    "counted": LEDGER_SCHEMA,
}


def start_counting_answers(
    requests: DataFrame, catalog: ModelCatalog, location: str, every: str | None = None
) -> StreamingQuery:
    """Count each request exactly once, in the UTC hour of its event time.

    No watermark is used, because it would drop requests that arrive days late and evict IDs whose
    duplicates may still arrive. Deduplication uses a persisted ledger, so the stream is stateless.
    """
    scorer = Scorer.current(catalog)
    sink = _open_tables(requests.sparkSession, location)

    def count_by_hour(batch: DataFrame) -> Tables:
        new_requests = materialize(
            filter_new_requests(batch, sink.read()["counted"]), "new-requests"
        )
        scored = scorer.score(scorer.for_asked_kind(new_requests), "book_title")
        by_hour = scored.groupBy(
            utc_hour(col("requested_at")).alias("hour_start"), "model_kind"
        )
        counts = by_hour.agg(
            count("*").alias("n_requests"),
            count_if(col("prediction") == 1).alias("n_positive"),
            count_if(col("prediction") == 0).alias("n_negative"),
            count_if(col("prediction").isNull()).alias("n_unanswered"),
        )
        return {"hours": counts, "counted": build_ledger_entries(new_requests)}

    return start_merge_stream(requests, count_by_hour, sink, every)


def read_hours(spark: SparkSession, location: str) -> DataFrame:
    """Read the running counts per hour and model kind."""
    return _open_tables(spark, location).read()["hours"]


def _open_tables(spark: SparkSession, location: str) -> MergedTables:
    def sum_hourly_counts(tables: Tables) -> Tables:
        sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        return {
            **tables,
            "hours": tables["hours"].groupBy("hour_start", "model_kind").agg(*sums),
        }

    return MergedTables(spark, location, _SCHEMAS, sum_hourly_counts)
