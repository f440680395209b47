"""Score book titles from a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.scoring import Scorer
from wordgrove.sources.merged_tables import MergedTables, Tables
from wordgrove.streaming.sinks import start_merge_stream

_SCHEMAS = {
    "answers": "request_id bigint, model_kind string, model_id bigint, answer string"
}


def start_scoring_stream(
    requests: DataFrame, catalog: ModelCatalog, location: str, every: str | None = None
) -> StreamingQuery:
    """Append one answer per input row to ``location``, using the requested kind's current model.

    Each micro-batch is scored like a batch job, so models can be any size. The stream is
    stateless, and late or duplicate requests need no special handling.
    """
    scorer = Scorer.current(catalog)

    def score_batch(batch: DataFrame) -> Tables:
        answers = scorer.answer(scorer.for_asked_kind(batch), "book_title")
        return {
            "answers": answers.select("request_id", "model_kind", "model_id", "answer")
        }

    sink = MergedTables(requests.sparkSession, location, _SCHEMAS)
    return start_merge_stream(requests, score_batch, sink, every)


def read_answers(spark: SparkSession, location: str) -> DataFrame:
    """Read the answers from all committed micro-batches."""
    return MergedTables(spark, location, _SCHEMAS).read()["answers"]
