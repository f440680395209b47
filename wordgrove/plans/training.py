"""Jobs that train and save classifiers."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, rtrim

from wordgrove.operators import forms
from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.cleaning import (
    RATINGS_LAYOUT,
    Layout,
    clean,
    aggregate_text_counts,
)
from wordgrove.operators.diagnostics import count_outcomes_by_model
from wordgrove.operators.examples import TrainingSet
from wordgrove.operators.features import FeatureModel
from wordgrove.operators.metrics import binary_metrics
from wordgrove.operators.scoring import Scorer
from wordgrove.operators.training import Classifier, Engine, fit_classifier
from wordgrove.operators.trees import printed_trees
from wordgrove.parallel import run_concurrently
from wordgrove.settings import ModelSettings
from wordgrove.sources.model_store import write_catalog
from wordgrove.sources.releases import new_release, publish_tables
from wordgrove.sources.scratch import materialize
from wordgrove.sources.small_tables import create_literal_table

_ORDER_REPORT = (
    "model_kind string, form_id bigint, n_trees int, max_depth int, depth int, n_rows bigint, "
    "accuracy double"
)


def train_classifier(
    ratings: DataFrame,
    features: FeatureModel,
    settings: ModelSettings,
    output: str,
    layout: Layout = RATINGS_LAYOUT,
    engine: Engine = "sparse",
) -> DataFrame:
    """Train on all clean ratings and replace the model and its vocabulary at ``output``.

    Returns one row per tree of the reloaded model, with its ``rules`` and the model's
    ``accuracy`` on the training rows. The rules are also saved as text.
    """
    text_counts = materialize(
        aggregate_text_counts(clean(ratings, layout), layout), "tally"
    )
    training_set = TrainingSet.with_features(text_counts, features)
    return _save_with_rules(
        fit_classifier(training_set, settings, engine), text_counts, output
    )


def run_train_requests(
    requests: DataFrame,
    ratings: DataFrame,
    features: FeatureModel,
    output: str,
    layout: Layout = RATINGS_LAYOUT,
    engine: Engine = "sparse",
) -> DataFrame:
    """Train a model from each kind's latest valid request form and save it to ``<output>/<kind>``.

    Invalid forms are written to ``<output>/rejected`` with a rejection reason. A kind with no valid
    form keeps its existing model. Returns one row per model trained.
    """
    spark = requests.sparkSession
    validated_df = forms.validate_forms(requests)
    rejected_tables = {"forms": forms.rejected_forms(validated_df)}
    jobs = [
        partial(forms.latest_orders, validated_df),
        partial(publish_tables, f"{output}/rejected", rejected_tables),
    ]
    latest_requests, _ = run_concurrently(spark, jobs)
    if not latest_requests:
        return create_literal_table(spark, _ORDER_REPORT)

    text_counts = materialize(
        aggregate_text_counts(clean(ratings, layout), layout), "tally"
    )
    training_set = TrainingSet.with_features(text_counts, features)

    def train_and_save(request: forms.TrainingRequest) -> DataFrame:
        classifier = fit_classifier(training_set, request.settings, engine)
        return _save_with_rules(
            classifier, text_counts, f"{output}/{classifier.kind}"
        ).agg(
            lit(classifier.kind).alias("model_kind"),
            lit(request.form_id).cast("bigint").alias("form_id"),
            count("*").cast("int").alias("n_trees"),
            lit(request.settings.max_depth).alias("max_depth"),
            *[F.max(name).alias(name) for name in ("depth", "n_rows", "accuracy")],
        )

    reports = run_concurrently(
        spark, [partial(train_and_save, request) for request in latest_requests]
    )
    return reduce(DataFrame.unionByName, reports)


def _save_with_rules(
    classifier: Classifier, tally: DataFrame, output: str
) -> DataFrame:
    """Save the model, committing only after it is reloaded, evaluated and dumped as text rules."""
    spark = tally.sparkSession
    with new_release(spark, output) as folder:
        saved_catalog = write_catalog(classifier.as_catalog(), folder)
        jobs = [
            partial(_compute_training_metrics, saved_catalog, tally),
            partial(_write_rules, classifier, saved_catalog, f"{folder}/rules"),
        ]
        training_metrics, trees = run_concurrently(spark, jobs)
    return trees.select(
        "tree_no",
        "tree_weight",
        lit(training_metrics.n).cast("bigint").alias("n_rows"),
        lit(len(classifier.features.terms)).alias("n_features"),
        "depth",
        "rules",
        lit(training_metrics.accuracy).alias("accuracy"),
    )


def _compute_training_metrics(saved: ModelCatalog, tally: DataFrame) -> Row:
    return binary_metrics(
        count_outcomes_by_model(tally, Scorer.every_model(saved))
    ).first()


def _write_rules(classifier: Classifier, saved: ModelCatalog, path: str) -> DataFrame:
    """Write the trees to text files that form a complete model dump when read in filename order."""
    trees = materialize(printed_trees(saved.models, saved.nodes), "rules")
    header = (
        f"{classifier.kind}: numTrees={len(classifier.tree_weights)}, numClasses=2, "
        f"numFeatures={len(classifier.features.terms)}"
    )
    header_df = create_literal_table(
        trees.sparkSession, "tree_no int, tree_text string", [(-1, header)]
    )
    dump_df = header_df.unionByName(trees.select(header_df.columns)).orderBy("tree_no")
    dump_df.select(rtrim("tree_text", lit("\n"))).write.text(path)
    return trees
