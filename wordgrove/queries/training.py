"""Queries that train and evaluate random forest and gradient-boosted trees (GBT) models."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wordgrove.operators import sparse_ensembles
from wordgrove.operators.cleaning import Layout
from wordgrove.operators.training import ENGINES
from wordgrove.plans import promotion, training
from wordgrove.plans.experiments import Experiment
from wordgrove.queries.inputs import read_rating_text_counts
from wordgrove.settings import (
    BoostingSettings,
    ForestSettings,
    ModelSettings,
    VocabularySettings,
)
from wordgrove.sources.model_store import load_catalog, load_features, save_catalog
from wordgrove.sources.scratch import scratch_path
from wordgrove.sources.tables import read_table


def train_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a random forest using the saved vocabulary; return each tree's rules."""
    return _train(spark, sf_dir, ForestSettings())


def train_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a GBT model using the saved vocabulary; return each tree's rules."""
    return _train(spark, sf_dir, BoostingSettings())


def run_train_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a model for the latest valid training request of each model kind."""
    return training.run_train_requests(
        read_table(spark, sf_dir, "train_requests"),
        read_table(spark, sf_dir, "book_ratings"),
        load_features(spark, sf_dir),
        scratch_path(spark, "models"),
    )


def prepare_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare the corpus, train both models on all rows, and evaluate on the exported sample."""
    model_settings = [ForestSettings(), BoostingSettings()]
    return _create_ratings_experiment(spark, sf_dir).prepare_train_test(
        model_settings, scratch_path(spark, "models")
    )


def train_save_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train both models and score the request log before and after a save/load round trip."""
    model_settings = [ForestSettings(), BoostingSettings(max_iter=10, max_depth=3)]
    requests = read_table(spark, sf_dir, "title_requests")
    output_path = scratch_path(spark, "models")
    return _create_ratings_experiment(spark, sf_dir).train_save_predict(
        model_settings, requests, output_path
    )


def retrain_and_promote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain both models and promote each one that beats the current model's test accuracy."""
    store_path = scratch_path(spark, "models")
    save_catalog(load_catalog(spark, sf_dir), store_path)
    ratings, test_rows = (
        read_table(spark, sf_dir, name) for name in ("book_ratings", "test_rows")
    )
    model_settings = [ForestSettings(), BoostingSettings()]
    return promotion.retrain_and_promote(ratings, test_rows, store_path, model_settings)


def holdout_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a random forest with entropy impurity on 70% of the ratings and score the rest."""
    return _create_ratings_experiment(spark, sf_dir).score_holdout(
        ForestSettings(impurity="entropy")
    )


def holdout_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a GBT model on 70% of the ratings and score the rest."""
    return _create_ratings_experiment(spark, sf_dir).score_holdout(BoostingSettings())


def tune_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search tree count, depth and impurity on held-out ratings; save the best forest."""
    grid = [
        ForestSettings(*params)
        for params in product((5, 20), (5, 10), ("entropy", "gini"))
    ]
    return _create_ratings_experiment(spark, sf_dir).tune(
        grid, scratch_path(spark, "best-model")
    )


def tune_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search tree count, depth and step size on held-out ratings; save the best GBT model."""
    grid = [
        BoostingSettings(*params) for params in product((5, 10), (3, 5), (0.1, 0.3))
    ]
    return _create_ratings_experiment(spark, sf_dir).tune(
        grid, scratch_path(spark, "best-model")
    )


def cross_validate_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare random forest and GBT models using 3-fold cross-validation on the ratings."""
    model_settings = [ForestSettings(), BoostingSettings(max_iter=5, max_depth=3)]
    return _create_ratings_experiment(spark, sf_dir).cross_validate(model_settings)


def compare_stop_word_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare GBT performance on held-out ratings with and without stop word removal."""
    model_settings = [BoostingSettings(max_iter=10, max_depth=3)]
    modes = {
        "kept": {},
        "removed": {"excluded": read_table(spark, sf_dir, "stop_words")},
    }
    return (
        _create_ratings_experiment(spark, sf_dir)
        .compare(model_settings, "stop_mode", modes)
        .drop("model_kind")
    )


def compare_holdout_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare random forest holdout accuracy when splitting by row and by title.

    When splitting by row, most held-out titles also appear in the training set. Splitting by
    title evaluates on unseen titles only.
    """
    split_keys = {"row": {"split_key": "row_id"}, "title": {"split_key": "book_title"}}
    return _create_ratings_experiment(spark, sf_dir).compare(
        [ForestSettings()], "held_out_by", split_keys
    )


def compare_training_engines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare this library's training engine with MLlib on held-out ratings."""
    model_settings = [
        ForestSettings(num_trees=10),
        BoostingSettings(max_iter=4, max_depth=3),
    ]
    engines = {name: {"engine": name} for name in ENGINES}
    return _create_ratings_experiment(spark, sf_dir).compare(
        model_settings, "engine", engines
    )


def classify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict toxicity of held-out documents, reusing the classifier with another column layout."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    experiment = Experiment(
        read_table(spark, sf_dir, "documents").join(labels, "doc_id"),
        Layout(text="text", label="toxic", index="doc_id", numeric=()),
        VocabularySettings(min_df=5),
    )
    return experiment.score_holdout(BoostingSettings(max_iter=5, max_depth=3))


def fit_single_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a Gini decision tree on term presence; the result is deterministic across clusters."""
    return sparse_ensembles.fit_presence_tree(read_rating_text_counts(spark, sf_dir))


def fit_boosted_stumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ten boosted stumps on term presence; the result is deterministic across clusters."""
    return sparse_ensembles.fit_presence_stumps(read_rating_text_counts(spark, sf_dir))


def _train(spark: SparkSession, folder: str, settings: ModelSettings) -> DataFrame:
    ratings = read_table(spark, folder, "book_ratings")
    features = load_features(spark, folder)
    return training.train_classifier(
        ratings, features, settings, scratch_path(spark, "model")
    )


def _create_ratings_experiment(spark: SparkSession, folder: str) -> Experiment:
    return Experiment(read_table(spark, folder, "book_ratings"))
