"""Tests for scoring: MLlib parity, the join fallback for large models, and error handling."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit, nullif, timestamp_micros, when

from tests.awkward_tables import WORDS, at
from tests.comparing import assert_matches_sql, assert_rows
from wordgrove.cli import main
from wordgrove.errors import InvalidSettingError, MissingModelError
from wordgrove.functions.text import lower_case
from wordgrove.operators import joins, routing, trees
from wordgrove.operators.catalog import ModelInfo, model_id_as_of
from wordgrove.operators.cleaning import clean
from wordgrove.operators.dumps import dump_nodes
from wordgrove.operators.features import FeatureModel
from wordgrove.operators.scoring import Scorer
from wordgrove.plans import answer_table, prediction
from wordgrove.queries import prediction as queries
from wordgrove.queries import prediction_sql
from wordgrove.sources import merged_tables, model_store
from wordgrove.sources.mllib_models import load_mllib_classifier, to_mllib
from wordgrove.sources.small_tables import create_literal_table
from wordgrove.sources.tables import read_table


@pytest.fixture(scope="module")
def lower_case_rows(ratings):
    return clean(ratings, keep_index=True).withColumn(
        "book_title", lower_case(col("book_title"))
    )


@pytest.fixture(scope="module", params=["rf", "gbt"])
def mllib_model(request, lower_case_rows, tmp_path_factory):
    """Fit and save a plain MLlib pipeline with a custom tokenizer pattern."""
    estimator = (
        RandomForestClassifier(maxDepth=8)
        if request.param == "rf"
        else GBTClassifier(maxIter=4)
    )
    stages = [
        RegexTokenizer(inputCol="book_title", outputCol="words", pattern=r"[\s_]"),
        CountVectorizer(inputCol="words", outputCol="features"),
        estimator.setLabelCol("should_read").setSeed(1),
    ]
    model = Pipeline(stages=stages).fit(lower_case_rows)
    path = tmp_path_factory.mktemp("mllib")
    model.save(str(path / "whole"))
    PipelineModel(model.stages[:2]).save(str(path / "features"))
    model.stages[-1].save(str(path / "classifier"))
    return request.param, model, path


def test_imported_model_matches_mllib_scores(
    spark, mllib_model, lower_case_rows, tmp_path
):
    kind, model, path = mllib_model
    assert main(["import-mllib", str(path / "whole"), str(tmp_path)]) == 0
    loaded_catalog = model_store.load_catalog(spark, str(tmp_path))
    scored = prediction.predict_table(
        lower_case_rows, "book_title", loaded_catalog, [kind]
    )
    expected = model.transform(lower_case_rows).select(
        "row_id", vector_to_array("probability")[1], "prediction"
    )
    assert_rows(scored.select("row_id", "probability", "prediction"), expected)


@pytest.mark.parametrize("kind", ["rf", "gbt"])
def test_mllib_export_preserves_scores(spark, data_dir, tmp_path, kind):
    dataset_dir = str(data_dir / "sf0.001")
    path = str(tmp_path / "model")
    assert main(["export-mllib", path, "--models", dataset_dir, "--kind", kind]) == 0
    ratings = read_table(spark, dataset_dir, "book_ratings").dropna()
    titles_df = ratings.select(
        "row_id", lower_case(col("book_title")).alias("book_title")
    )
    loaded_catalog = model_store.load_catalog(spark, dataset_dir)
    expected = prediction.predict_table(titles_df, "book_title", loaded_catalog, [kind])
    exported = PipelineModel.load(path)
    scored = exported.transform(titles_df).select(
        "row_id", vector_to_array("probability")[1]
    )
    assert_rows(scored, expected.select("row_id", "probability"))
    assert exported.stages[-1].getNumTrees == loaded_catalog.current(kind).n_trees


def test_exported_forest_reports_tree_count(catalog):
    assert (
        "numTrees=4," in to_mllib(catalog, "rf", "book_title").stages[-1].toDebugString
    )


def test_feature_importances_and_debug_string_match_mllib(spark, mllib_model):
    _, model, path = mllib_model
    features = model_store.load_features(spark, str(path / "features"))
    ensemble = model.stages[-1]
    loaded_catalog = load_mllib_classifier(
        spark, str(path / "classifier"), features
    ).as_catalog()
    importances = zip(features.terms, ensemble.featureImportances.toArray().tolist())
    assert_rows(
        trees.term_importance(loaded_catalog).select("term", "importance"),
        [p for p in importances if p[1]],
    )

    dump_df = create_literal_table(
        spark, "dump_id bigint, dump_text string", [(1, ensemble.toDebugString)]
    )
    parsed = dump_nodes(dump_df).drop("dump_id")
    nodes = trees.node_table(loaded_catalog).withColumn(
        "prediction", when(col("is_leaf"), col("prediction"))
    )
    assert_rows(parsed, nodes.select(parsed.columns))


def test_standalone_mllib_classifier_requires_matching_feature_model(
    spark, mllib_model
):
    path = str(mllib_model[2] / "classifier")
    with pytest.raises(MissingModelError, match="feature model"):
        load_mllib_classifier(spark, path)
    with pytest.raises(InvalidSettingError, match="features"):
        load_mllib_classifier(spark, path, FeatureModel(("owl",)))


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(WORDS) | st.text(max_size=2)).map("".join),
        min_size=100,
    )
)
def test_python_worker_tokenization_matches_spark(spark, catalog, titles):
    titles_df = create_literal_table(
        spark, "no int, title string", list(enumerate([None, *titles]))
    )
    custom_separator_models = [
        model._replace(separator="[^a-z0-9_]") for model in catalog.history
    ]
    expected = Scorer(custom_separator_models, catalog.described_nodes()).score_each(
        titles_df, "title"
    )
    assert_rows(Scorer.every_model(catalog).score_each(titles_df, "title"), expected)


def test_all_null_batch_returns_null_answers(catalog):
    assert_rows(
        prediction.predict_titles([None], catalog).select("answer"), [(None,), (None,)]
    )


def test_join_scoring_handles_deep_trees(spark, awkward, monkeypatch):
    monkeypatch.setattr(routing, "MAX_BROADCAST_NODES", 12)
    result = queries.predict_with_model_in_force(spark, awkward)
    assert_matches_sql(result, awkward, prediction_sql.PREDICT_WITH_MODEL_IN_FORCE)


@pytest.mark.parametrize(
    "method", [Scorer.score, Scorer.with_leaves, Scorer.with_running_scores]
)
def test_join_scoring_matches_broadcast_scoring(
    catalog, ratings, monkeypatch, set_conf, method
):
    shallow_models = [model for model in catalog.history if model.model_id in (1, 3, 5)]
    titles_df = ratings.select(
        "row_id", "book_title", nullif(col("row_id") % 7, lit(0)).alias("model_id")
    )
    expected = method(
        Scorer(shallow_models, catalog.described_nodes()), titles_df, "book_title"
    )
    monkeypatch.setattr(routing, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(joins, "POPULAR_KEYS", 3)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_scorer = Scorer(shallow_models, catalog.described_nodes())
    assert not join_scorer.is_in_memory
    assert_rows(
        method(join_scorer, titles_df, "book_title").select(expected.columns), expected
    )


@pytest.mark.parametrize("max_broadcast_nodes", [0, routing.MAX_BROADCAST_NODES])
@pytest.mark.parametrize(
    "table, kept, message",
    [
        ("models", "model_kind = 'rf'", "no saved model"),
        ("nodes", "tree_no > 0", "nodes"),
        ("terms", "vocab_id = 3", "vocabulary"),
    ],
)
def test_incomplete_catalog_raises_missing_model_error(
    catalog, monkeypatch, max_broadcast_nodes, table, kept, message
):
    monkeypatch.setattr(routing, "MAX_BROADCAST_NODES", max_broadcast_nodes)
    with pytest.raises(MissingModelError, match=message):
        Scorer.current(
            replace(catalog, **{table: getattr(catalog, table).filter(kept)})
        )


@pytest.mark.parametrize(
    "load", [model_store.load_catalog, model_store.load_features, load_mllib_classifier]
)
def test_empty_location_raises_missing_model_error(spark, tmp_path, load):
    with pytest.raises(MissingModelError, match=tmp_path.name):
        load(spark, str(tmp_path))


def test_predict_titles_accepts_strings(catalog):
    titles = ["Night: A Garden", "GARDEN, a night", "?!", "", "1984", None]
    answers = (
        prediction.predict_titles(titles, catalog, ["gbt"])
        .orderBy("title_no")
        .collect()
    )
    scores = [answer.probability for answer in answers]
    assert scores[0] == scores[1] and scores[2] == scores[3] and scores[4] is not None
    assert answers[5][-3:] == (None, None, None)
    assert prediction.predict_titles(titles[0], catalog, ["gbt"]).first() == answers[0]


def test_as_of_model_lookup_handles_long_history(spark):
    history = [ModelInfo(i, "rf", 1, i // 2 * 10, "") for i in range(1000)]
    active_model_id = model_id_as_of(history, lit("rf"), timestamp_micros("id"))
    expected = [
        (t, None if t < 0 else min(t // 10 * 2 + 1, 999)) for t in range(-2, 5020)
    ]
    assert_rows(spark.range(-2, 5020).select("id", active_model_id), expected)


def test_overlapping_repeated_and_interrupted_upserts_match_single_load(
    spark, awkward, catalog, tmp_path, monkeypatch
):
    requests = read_table(spark, awkward, "title_requests")
    location = str(tmp_path)
    late_df = requests.filter(col("requested_at") > at(20))
    early_df = requests.filter(col("requested_at") < at(40))
    answer_table.upsert_requests(late_df, catalog, location)
    snapshot = answer_table.read_answers(spark, location).toArrow()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merged_tables, "add_commit", lambda *args, **kwargs: 1 / 0)
        answer_table.upsert_requests(early_df, catalog, location)
    assert_rows(answer_table.read_answers(spark, location), snapshot)

    for batch_df in (early_df.filter("request_id % 2 = 0"), early_df, early_df):
        answer_table.upsert_requests(batch_df, catalog, location)
    assert_matches_sql(
        answer_table.read_answers(spark, location),
        awkward,
        prediction_sql.UPSERT_TITLE_ANSWERS,
    )
