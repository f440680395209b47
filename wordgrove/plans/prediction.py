"""Jobs that score titles with saved models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordgrove.functions.literals import look_up
from wordgrove.functions.scores import READING_ADVICE, ClassNames
from wordgrove.operators.catalog import ModelCatalog, model_id_as_of
from wordgrove.operators.scoring import Scorer
from wordgrove.settings import KINDS
from wordgrove.sources.mllib_models import load_mllib_classifier
from wordgrove.sources.model_store import load_catalog, load_features, save_catalog
from wordgrove.sources.small_tables import create_literal_table


def predict_table(
    df: DataFrame,
    text_col: str,
    catalog: ModelCatalog,
    kinds: Sequence[str] = KINDS,
    names: ClassNames = READING_ADVICE,
) -> DataFrame:
    """Score every row with the current model of each kind."""
    scorer = Scorer.current(catalog, kinds)
    model_inputs = scorer.for_each_model(df.drop("model_id", "model_kind"))
    return scorer.answer(model_inputs, text_col, names)


def predict_titles(
    titles: str | Sequence[str | None],
    catalog: ModelCatalog,
    kinds: Sequence[str] = KINDS,
    names: ClassNames = READING_ADVICE,
) -> DataFrame:
    """Score a single title or a small in-memory list of titles, indexed by ``title_no``."""
    indexed_titles = list(enumerate([titles] if isinstance(titles, str) else titles))
    titles_df = create_literal_table(
        catalog.models.sparkSession, "title_no int, book_title string", indexed_titles
    )
    return predict_table(titles_df, "book_title", catalog, kinds, names)


def predict_requests(
    requests: DataFrame, catalog: ModelCatalog, kind: str
) -> DataFrame:
    """Return one prediction per request for ``kind``, using its current model.

    Deduplication runs after scoring, so scores are shuffled instead of titles.
    """
    matching_requests = requests.filter(col("model_kind") == kind)
    predictions = predict_table(matching_requests, "book_title", catalog, [kind])
    return predictions.select(
        "request_id", "probability", "prediction", "answer"
    ).distinct()


def import_and_predict(
    requests: DataFrame, model_paths: Sequence[tuple[str, str]], output: str
) -> DataFrame:
    """Import native MLlib models and return one prediction per request, using the requested kind.

    ``model_paths`` holds (classifier, feature model) path pairs; those files are not modified. The
    imported models replace those at ``output``, where all other jobs can load them.
    """
    spark = requests.sparkSession
    classifiers = {
        model_id: load_mllib_classifier(
            spark, classifier_path, load_features(spark, features_path)
        )
        for model_id, (classifier_path, features_path) in enumerate(model_paths, 1)
    }
    save_catalog(
        ModelCatalog.combine([clf.as_catalog(i) for i, clf in classifiers.items()]),
        output,
    )
    scorer = Scorer.every_model(load_catalog(spark, output))
    n_trees = {model_id: len(clf.tree_weights) for model_id, clf in classifiers.items()}
    n_features = {
        model_id: len(clf.features.terms) for model_id, clf in classifiers.items()
    }
    predictions = scorer.answer(scorer.for_asked_kind(requests), "book_title").select(
        "request_id",
        "model_kind",
        look_up(col("model_id"), n_trees, "int").alias("n_trees"),
        look_up(col("model_id"), n_features, "int").alias("n_features"),
        "probability",
        "prediction",
        "answer",
    )
    return predictions.distinct()


def predict_as_of(df: DataFrame, catalog: ModelCatalog, time_col: str) -> DataFrame:
    """Score each ``book_title`` with the model active for its ``model_kind`` as of ``time_col``."""
    model_id = model_id_as_of(catalog.history, col("model_kind"), col(time_col))
    return Scorer.every_model(catalog).answer(
        df.withColumn("model_id", model_id), "book_title"
    )


def replay_requests(requests: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Return one prediction per request, using the model that was active at request time."""
    predictions = predict_as_of(requests, catalog, "requested_at")
    return predictions.select(
        "request_id", "model_id", "probability", "answer"
    ).distinct()
