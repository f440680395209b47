"""Update both current models' metrics per test file as labelled rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordgrove.operators import metrics
from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.cleaning import TEST_ROWS_LAYOUT, clean
from wordgrove.operators.scoring import Scorer
from wordgrove.sources.merged_tables import MergedTables, create_counter_table
from wordgrove.streaming.sinks import start_merge_stream


def start_evaluating(
    test_rows: DataFrame, catalog: ModelCatalog, location: str, every: str | None = None
) -> StreamingQuery:
    """Accumulate confusion matrix counts per test file. A file may span multiple micro-batches."""
    scorer = Scorer.current(catalog)

    def count_batch_outcomes(batch: DataFrame) -> dict[str, DataFrame]:
        scored = scorer.score_each(batch, TEST_ROWS_LAYOUT.text)
        counts = metrics.outcome_counts(
            scored, TEST_ROWS_LAYOUT.label, by=["test_id", "model_kind"]
        )
        return {"outcomes": counts}

    sink = _open_tables(test_rows.sparkSession, location)
    return start_merge_stream(
        clean(test_rows, TEST_ROWS_LAYOUT), count_batch_outcomes, sink, every
    )


def read_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Return the running metrics per test file and model kind."""
    return metrics.binary_metrics(_open_tables(spark, location).read()["outcomes"])


def _open_tables(spark: SparkSession, location: str) -> MergedTables:
    key_schema = "test_id bigint, model_kind string"
    return create_counter_table(
        spark, location, "outcomes", key_schema, tuple(metrics.CONFUSION_CELLS)
    )
