"""Jobs that evaluate saved models on labelled data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count, when

from wordgrove.functions.numbers import is_numeric
from wordgrove.functions.scores import READING_ADVICE, ClassNames
from wordgrove.operators import metrics, sampling, uploads
from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.cleaning import (
    RATINGS_LAYOUT,
    TEST_ROWS_LAYOUT,
    Layout,
    nullify_invalid_rows,
    clean,
    aggregate_text_counts,
)
from wordgrove.operators.diagnostics import count_outcomes_by_model
from wordgrove.operators.scoring import Scorer
from wordgrove.settings import BOOSTED, SEED, TEST_FRACTION
from wordgrove.sources.releases import publish_tables
from wordgrove.sources.scratch import temporary
from wordgrove.sources.upload_folders import read_upload_records


def get_test_layout(layout: Layout, kind: str) -> Layout:
    """Return the test layout for a model kind; only boosted trees validate numeric columns."""
    return layout if kind == BOOSTED else replace(layout, numeric=())


def evaluate_model(
    df: DataFrame,
    catalog: ModelCatalog,
    kind: str,
    output: str,
    layout: Layout = TEST_ROWS_LAYOUT,
    by: Sequence[str] = (),
    names: ClassNames = READING_ADVICE,
) -> dict[str, DataFrame]:
    """Evaluate the current model of ``kind`` on labelled rows, optionally grouped by ``by``.

    Saves and returns ``metrics``, ``confusion_matrix`` and ``report``, all from one scoring pass.
    Groups with no valid rows are reported with zero counts.
    """
    scored_df = Scorer.current(catalog, [kind]).score_each(
        nullify_invalid_rows(df, layout, by), "text"
    )
    with temporary(
        metrics.outcome_counts(scored_df, "label", by=by), "outcomes"
    ) as counts:
        tables = {
            "metrics": metrics.binary_metrics(counts),
            "confusion_matrix": metrics.confusion_matrix(counts, layout.label),
            "report": metrics.classification_report(counts, names),
        }
        return publish_tables(output, tables)


def evaluate_uploads(
    records: DataFrame, catalog: ModelCatalog, output: str
) -> dict[str, DataFrame]:
    """Evaluate both current models on the parsed records of each uploaded CSV file.

    Saves and returns the ``metrics`` per file and kind, and the ``rejected`` records. A file with
    no title or label column gets the ``status`` ``missing_column``; other files are unaffected.
    """
    scorer = Scorer.current(catalog)
    with temporary(uploads.validate_records(records), "records") as validated_df:
        scored_df = scorer.score_each(validated_df, "book_title")
        group_cols = ["file_id", "model_kind", "status"]
        counts = metrics.outcome_counts(scored_df, "should_read", by=group_cols)
        tables = {
            "metrics": metrics.binary_metrics(counts).drop(*metrics.CONFUSION_CELLS),
            "rejected": uploads.get_rejected_records(validated_df),
        }
        return publish_tables(output, tables)


def evaluate_folder(
    folder: str, catalog: ModelCatalog, output: str, file_name: str | None = None
) -> dict[str, DataFrame]:
    """Evaluate both current models on every CSV file in a folder, or only on ``file_name``.

    Like :func:`evaluate_uploads`, but includes the confusion matrix counts. Boosted trees are
    evaluated only on records with a numeric rating, and also report ``missing_column`` for files
    with no rating column.
    """
    scorer = Scorer.current(catalog)
    records = read_upload_records(
        catalog.models.sparkSession, f"{folder}/{file_name or ''}"
    )
    rating_flags = {
        "has_ratings": array_contains("header", uploads.RATING),
        "is_rated": is_numeric(uploads.field(uploads.RATING)),
    }
    with temporary(
        uploads.validate_records(records.withColumns(rating_flags)), "records"
    ) as validated_df:
        is_rating_optional = col("model_kind") != BOOSTED
        status = when(is_rating_optional | col("has_ratings"), col("status"))
        scored_df = scorer.score_each(validated_df, "book_title").select(
            col("file_id").alias("file_name"),
            "model_kind",
            status.otherwise("missing_column").alias("status"),
            when(is_rating_optional | col("is_rated"), col("should_read")).alias(
                "label"
            ),
            "prediction",
        )
        counts = metrics.outcome_counts(scored_df, "label", by=scored_df.columns[:3])
        rejected_df = uploads.get_rejected_records(validated_df).withColumnRenamed(
            "file_id", "file_name"
        )
        tables = {"metrics": metrics.binary_metrics(counts), "rejected": rejected_df}
        return publish_tables(output, tables)


def evaluate_sample(
    ratings: DataFrame,
    catalog: ModelCatalog,
    layout: Layout = RATINGS_LAYOUT,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Estimate both current models' metrics from one sample of the clean ratings."""
    clean_df = clean(ratings, layout, keep_index=True)
    sample_counts = aggregate_text_counts(
        sampling.sample(clean_df, layout.index_of(clean_df), fraction, seed), layout
    )
    metrics_df = metrics.binary_metrics(
        count_outcomes_by_model(sample_counts, Scorer.current(catalog))
    )
    return metrics_df.select(
        "model_kind",
        clean_df.agg(count("*")).scalar().alias("n_rows"),
        col("n").alias("n_sampled"),
        *metrics.CONFUSION_CELLS,
        "accuracy",
        "precision",
        "recall",
    )
