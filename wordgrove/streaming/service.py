"""Online model serving: one stream retrains as forms arrive, and another scores requests.

The streams share only a model registry. Each new model is committed atomically with its vocabulary,
so requests never block on training or see a partially written model.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from wordgrove.functions.literals import look_up
from wordgrove.operators import forms
from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.cleaning import clean, aggregate_text_counts
from wordgrove.operators.examples import TrainingSet
from wordgrove.operators.forms import TrainingRequest
from wordgrove.operators.scoring import Scorer
from wordgrove.operators.training import fit_classifier
from wordgrove.parallel import run_concurrently
from wordgrove.settings import KINDS
from wordgrove.sources.merged_tables import MergedTables, Tables
from wordgrove.sources.model_store import CATALOG_TABLES, catalog_tables
from wordgrove.sources.small_tables import collect_small_table, create_literal_table
from wordgrove.sources.tables import SCHEMAS
from wordgrove.streaming.sinks import start_merge_stream

_REGISTRY_SCHEMAS = {
    **{name: SCHEMAS[name] for name in CATALOG_TABLES},
    "fulfilled_forms": "form_id bigint, submitted_at timestamp, model_kind string, model_id bigint",
    "rejected_forms": "form_id bigint, submitted_at timestamp, model_kind string, problem string",
}
_ANSWER_SCHEMAS = {
    "answers": (
        "request_id bigint, answered_at timestamp, model_kind string, model_id bigint, "
        "form_id bigint, probability double, answer string"
    )
}


def seed_registry(catalog: ModelCatalog, location: str) -> None:
    """Seed the registry with its initial models. Subsequent calls are no-ops."""
    _open_registry_tables(catalog.models.sparkSession, location).merge(
        catalog_tables(catalog), "seed"
    )


def start_retraining_stream(
    requests: DataFrame,
    load_ratings: Callable[[], DataFrame],
    location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Retrain on the current ratings whenever a newer valid form arrives for a model kind.

    If there is a backlog, only the latest form per kind triggers training, since its model would
    immediately supersede the others. Invalid forms go to ``rejected_forms``, and a late or
    duplicate form never replaces the model from a newer one.
    """
    registry = _open_registry_tables(requests.sparkSession, location)

    def retrain(batch: DataFrame) -> Tables:
        validated = forms.validate_forms(batch)
        tables = registry.read()
        changes = {"rejected_forms": forms.rejected_forms(validated)}
        pending_requests = _filter_pending_orders(
            forms.latest_orders(validated), tables["fulfilled_forms"]
        )
        if pending_requests:
            changes |= _train_models(
                pending_requests, load_ratings(), _build_catalog(tables)
            )
        return changes

    return start_merge_stream(requests, retrain, registry, every)


def start_serving_stream(
    requests: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Score each request with the latest committed model of its kind, regardless of event time.

    Every micro-batch checks the registry for the current models. In-memory models are reloaded
    only when the current models change.
    """
    spark = requests.sparkSession
    registry = _open_registry_tables(spark, location)
    scorer: Scorer | None = None
    form_id_by_model: dict[int, int] = {}

    def score_batch(batch: DataFrame) -> Tables:
        nonlocal scorer, form_id_by_model
        tables = registry.read()
        catalog = _build_catalog(tables)
        current_models = [catalog.current(kind) for kind in KINDS]
        if scorer is None or scorer.models != current_models or not scorer.is_in_memory:
            scorer = Scorer(current_models, catalog.described_nodes())
            is_current = col("model_id").isin(
                [model.model_id for model in current_models]
            )
            model_forms = (
                tables["fulfilled_forms"]
                .filter(is_current)
                .select("model_id", "form_id")
            )
            form_id_by_model = dict(model_forms.collect())
        answers = scorer.answer(scorer.for_asked_kind(batch), "book_title").select(
            "request_id",
            current_timestamp().alias("answered_at"),
            "model_kind",
            "model_id",
            look_up(col("model_id"), form_id_by_model, "bigint").alias("form_id"),
            "probability",
            "answer",
        )
        return {"answers": answers}

    return start_merge_stream(
        requests, score_batch, _open_answer_tables(spark, location), every
    )


def read_registry(spark: SparkSession, location: str) -> Tables:
    """Read the three model tables, plus ``fulfilled_forms`` and ``rejected_forms``."""
    return _open_registry_tables(spark, location).read()


def read_served_answers(spark: SparkSession, location: str) -> DataFrame:
    """Read each request's first answer, with the originating ``form_id`` for retrained models."""
    return _open_answer_tables(spark, location).read()["answers"].drop("answered_at")


def _open_registry_tables(spark: SparkSession, location: str) -> MergedTables:
    def deduplicate_rejected_forms(tables: Tables) -> Tables:
        return {**tables, "rejected_forms": tables["rejected_forms"].distinct()}

    return MergedTables(
        spark, f"{location}/registry", _REGISTRY_SCHEMAS, deduplicate_rejected_forms
    )


def _open_answer_tables(spark: SparkSession, location: str) -> MergedTables:
    def deduplicate_answers(tables: Tables) -> Tables:
        first_answer = F.min(struct(*tables["answers"].columns[1:])).alias("first")
        answers = tables["answers"].groupBy("request_id").agg(first_answer)
        return {"answers": answers.select("request_id", "first.*")}

    return MergedTables(
        spark, f"{location}/served", _ANSWER_SCHEMAS, deduplicate_answers
    )


def _build_catalog(tables: Tables) -> ModelCatalog:
    return ModelCatalog(*[tables[name] for name in CATALOG_TABLES])


def _filter_pending_orders(
    requests: list[TrainingRequest], fulfilled_forms: DataFrame
) -> list[TrainingRequest]:
    """Return the training requests newer than the last fulfilled form for their model kind."""
    sort_key = array(unix_micros("submitted_at"), "form_id")
    latest = fulfilled_forms.groupBy("model_kind").agg(F.max(sort_key).alias("form"))
    collected = collect_small_table(latest, len(KINDS), "kinds").to_pydict()
    latest_by_kind = dict(zip(collected["model_kind"], collected["form"]))
    return [
        request
        for request in requests
        if [request.submitted_at, request.form_id]
        > latest_by_kind.get(request.settings.kind, [])
    ]


def _train_models(
    requests: list[TrainingRequest], ratings: DataFrame, catalog: ModelCatalog
) -> Tables:
    spark = ratings.sparkSession
    training_set = TrainingSet.with_features(
        aggregate_text_counts(clean(ratings)), catalog.newest_features()
    )
    fit_tasks = [
        partial(fit_classifier, training_set, request.settings) for request in requests
    ]
    classifiers = run_concurrently(spark, fit_tasks)

    first_id, saved_at = catalog.next_id_and_time()
    models, fulfilled_forms = [], []
    for model_id, (request, classifier) in enumerate(
        zip(requests, classifiers), first_id
    ):
        models.append(classifier.as_catalog(model_id, saved_at))
        fulfilled_forms.append(
            (request.form_id, request.submitted_at, classifier.kind, model_id)
        )
    return {
        **catalog_tables(ModelCatalog.combine(models)),
        "fulfilled_forms": create_literal_table(
            spark, _REGISTRY_SCHEMAS["fulfilled_forms"], fulfilled_forms
        ),
    }
