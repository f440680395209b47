"""End-to-end pipeline that trains, evaluates and saves models from a CSV file of ratings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.cleaning import (
    RATINGS_CSV_LAYOUT,
    Layout,
    clean,
    is_clean,
    aggregate_text_counts,
)
from wordgrove.operators.diagnostics import count_outcomes_by_model
from wordgrove.operators.examples import TrainingSet
from wordgrove.operators.metrics import CONFUSION_CELLS, binary_metrics
from wordgrove.operators.scoring import Scorer
from wordgrove.operators.training import fit_classifier
from wordgrove.parallel import run_concurrently
from wordgrove.plans.corpus import CorpusSettings, write_corpus
from wordgrove.plans.evaluation import get_test_layout
from wordgrove.settings import ModelSettings
from wordgrove.sources.csv_files import read_csv
from wordgrove.sources.model_store import load_features, write_catalog
from wordgrove.sources.releases import new_release, write_tables
from wordgrove.sources.scratch import materialize, scratch_scope


def train_test_from_csv(
    spark: SparkSession,
    path: str,
    output: str,
    model_configs: Sequence[ModelSettings],
    layout: Layout = RATINGS_CSV_LAYOUT,
    settings: CorpusSettings = CorpusSettings(),
) -> DataFrame:
    """Prepare the corpus, train the models, and evaluate them on the exported sample.

    Schemas are inferred separately for the input and the sample; the text column stays a string.
    Each step reads the previous step's files, and a rerun replaces all outputs atomically. The
    sample is not held out. Saves and returns a ``report`` with one row per model.
    """

    def read_ratings(csv_path: str) -> DataFrame:
        return read_csv(spark, csv_path, infer_types=True, text_columns=[layout.text])

    corpus_layout = replace(layout, numeric=())
    with new_release(spark, output) as folder, scratch_scope(spark):
        raw_df = read_ratings(path)
        clean_df = clean(raw_df, corpus_layout)
        flagged_df = clean_df.withColumn("_trainable", is_clean(clean_df, layout))
        text_counts = materialize(
            aggregate_text_counts(flagged_df, layout, by=["_trainable"]), "tally"
        )
        write_corpus(raw_df, folder, None, corpus_layout, settings, text_counts)
        features = load_features(spark, folder)
        training_set = TrainingSet.with_features(
            text_counts.filter("_trainable"), features
        )
        fit_jobs = [
            partial(fit_classifier, training_set, config) for config in model_configs
        ]
        *classifiers, sample_df = run_concurrently(
            spark, [*fit_jobs, partial(read_ratings, f"{folder}/test_sample")]
        )
        catalog = ModelCatalog.combine(
            [clf.as_catalog(i) for i, clf in enumerate(classifiers)]
        )
        saved_catalog = write_catalog(catalog, folder)
        count_cols = [
            lit(raw_df.count()).cast("bigint").alias("n_read"),
            lit(text_counts.agg(F.sum("n_rows")).first()[0])
            .cast("bigint")
            .alias("n_prepared"),
            lit(len(features.terms)).alias("n_features"),
            lit(training_set.n_rows).cast("bigint").alias("n_train"),
        ]
        outcomes = []
        for model in saved_catalog.history:
            test_counts = aggregate_text_counts(
                clean(sample_df, get_test_layout(layout, model.kind)), layout
            )
            outcomes.append(
                count_outcomes_by_model(
                    test_counts, Scorer([model], saved_catalog.described_nodes())
                )
            )
        report = binary_metrics(reduce(DataFrame.unionByName, outcomes)).select(
            "model_kind",
            *count_cols,
            col("n").alias("n_test"),
            *CONFUSION_CELLS,
            "accuracy",
        )
        return write_tables(folder, {"report": report})["report"]
