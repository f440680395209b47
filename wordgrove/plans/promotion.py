"""Retrain models and promote each candidate only if it outperforms the current model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.cleaning import (
    RATINGS_LAYOUT,
    TEST_ROWS_LAYOUT,
    Layout,
    clean,
    aggregate_text_counts,
)
from wordgrove.operators.diagnostics import count_outcomes_by_model
from wordgrove.operators.examples import TrainingSet
from wordgrove.operators.metrics import binary_metrics
from wordgrove.operators.scoring import Scorer
from wordgrove.operators.training import fit_classifier
from wordgrove.parallel import run_concurrently
from wordgrove.settings import KINDS, ModelSettings, VocabularySettings
from wordgrove.sources.model_store import load_catalog, save_catalog
from wordgrove.sources.scratch import materialize, scratch_scope
from wordgrove.sources.small_tables import create_literal_table

_REPORT_SCHEMA = (
    "model_kind string, current_id bigint, n_train bigint, n_features int, n_test bigint, "
    "current_correct bigint, candidate_correct bigint, promoted boolean, served_correct bigint"
)


def retrain_and_promote(
    ratings: DataFrame,
    test_df: DataFrame,
    location: str,
    model_configs: Sequence[ModelSettings],
    vocabulary_settings: VocabularySettings = VocabularySettings(),
    layout: Layout = RATINGS_LAYOUT,
    test_layout: Layout = TEST_ROWS_LAYOUT,
) -> DataFrame:
    """Refit the vocabulary, train one candidate per kind, and keep the better model of each.

    A candidate is promoted only if it is strictly more accurate on the held-out test rows.
    Promoted models and their vocabulary are committed atomically to ``location``, so an interrupted
    run leaves either the old models or the new. Returns one row per candidate; ``served_correct``
    is computed after reloading the active model from the store.
    """
    spark = ratings.sparkSession
    current_catalog = load_catalog(spark, location)
    with scratch_scope(spark):
        test_counts = materialize(
            aggregate_text_counts(clean(test_df, test_layout), test_layout), "test"
        )

        def evaluate_catalog(
            catalog: ModelCatalog, kinds: Sequence[str] = KINDS
        ) -> dict:
            metrics_df = binary_metrics(
                count_outcomes_by_model(test_counts, Scorer.current(catalog, kinds))
            )
            rows = metrics_df.selectExpr(
                "model_kind", "model_id", "n", "tn + tp AS correct"
            ).collect()
            return {row.model_kind: row for row in rows}

        current_metrics = evaluate_catalog(current_catalog)
        train_counts = aggregate_text_counts(clean(ratings, layout), layout)
        training_set = TrainingSet.with_own_vocabulary(
            train_counts, vocabulary_settings
        )
        classifiers = run_concurrently(
            spark,
            [partial(fit_classifier, training_set, config) for config in model_configs],
        )
        first_id, saved_at = current_catalog.next_id_and_time()
        candidates = ModelCatalog.combine(
            [
                clf.as_catalog(model_id, saved_at)
                for model_id, clf in enumerate(classifiers, first_id)
            ]
        )
        candidate_metrics = evaluate_catalog(
            candidates, sorted({config.kind for config in model_configs})
        )
        promoted = {
            kind: row
            for kind, row in candidate_metrics.items()
            if row.correct > current_metrics[kind].correct
        }
        if promoted:
            active_ids = [row.model_id for row in (current_metrics | promoted).values()]
            save_catalog(
                ModelCatalog.combine([current_catalog, candidates]).only(active_ids),
                location,
            )
        served_metrics = evaluate_catalog(load_catalog(spark, location))
    training_shape = training_set.n_rows, len(training_set.features.terms)
    report_rows = [
        (kind, current_metrics[kind].model_id, *training_shape, candidate.n)
        + (
            current_metrics[kind].correct,
            candidate.correct,
            kind in promoted,
            served_metrics[kind].correct,
        )
        for kind, candidate in candidate_metrics.items()
    ]
    return create_literal_table(spark, _REPORT_SCHEMA, report_rows)
