"""Tests for the persisted outputs and side effects of batch jobs."""

import json
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import collect_list

from tests.awkward_tables import MODEL_DUMP, at
from tests.comparing import assert_rows, sorted_rows
from wordgrove.functions.scores import ClassNames
from wordgrove.operators import metrics
from wordgrove.operators.cleaning import RATINGS_LAYOUT
from wordgrove.operators.dumps import dump_nodes
from wordgrove.operators.features import FeatureModel
from wordgrove.operators.uploads import split_records
from wordgrove.plans import evaluation, promotion, publishing, training
from wordgrove.queries.evaluation import approx_score_quantiles
from wordgrove.queries.inputs import current_models, read_valid_test_rows
from wordgrove.settings import BoostingSettings, ForestSettings
from wordgrove.sources import releases
from wordgrove.sources.model_store import load_catalog, save_catalog
from wordgrove.sources.releases import current_release, read_published
from wordgrove.sources.small_tables import create_literal_table
from wordgrove.sources.tables import SCHEMAS, read_table

FEATURES = FeatureModel(("garden", "tax", "manual", "owl"))


def test_training_replaces_model_only_on_success(spark, ratings, tmp_path, monkeypatch):
    def get_saved_models():
        return [
            (model.kind, model.n_trees)
            for model in load_catalog(spark, str(tmp_path)).history
        ]

    training.train_classifier(ratings, FEATURES, ForestSettings(2, 1), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(training, "printed_trees", lambda *tables: 1 / 0)
        training.train_classifier(
            ratings, FEATURES, ForestSettings(3, 1), str(tmp_path)
        )
    assert get_saved_models() == [("rf", 2)]
    training.train_classifier(ratings, FEATURES, BoostingSettings(4, 1), str(tmp_path))
    assert get_saved_models() == [("gbt", 4)]


def test_saved_rules_contain_complete_model_dump(spark, ratings, tmp_path):
    training.train_classifier(ratings, FEATURES, BoostingSettings(12, 2), str(tmp_path))
    files = sorted(
        (tmp_path / current_release(spark, str(tmp_path)) / "rules").glob("part-*")
    )
    dump_df = create_literal_table(
        spark,
        SCHEMAS["model_dumps"],
        [(1, "gbt", "".join(f.read_text() for f in files))],
    )
    columns = ["tree_no", "node_no", "prediction"]
    leaves_df = load_catalog(spark, str(tmp_path)).nodes.filter("left_child < 0")
    assert_rows(dump_nodes(dump_df).select(columns).dropna(), leaves_df.select(columns))


def test_invalid_train_request_does_not_replace_model(spark, ratings, tmp_path):
    def run_requests(*request_rows):
        requests_df = create_literal_table(
            spark, SCHEMAS["train_requests"], request_rows
        )
        return training.run_train_requests(
            requests_df, ratings, FEATURES, str(tmp_path)
        )

    trained_df = run_requests(
        (3, at(0), "rf", "5", None, "1", "gini", None),
        (1, at(1), "rf", "4", None, "1", "gini", None),
        (2, at(1), "rf", " 3", None, "2", "ENTROPY", None),
        (4, at(2), "gbt", None, "2", "0", None, "1"),
    )
    assert_rows(
        trained_df.select(trained_df.columns[:4]), [("rf", 2, 3, 2), ("gbt", 4, 2, 0)]
    )
    assert run_requests((5, at(3), "rf", "9", None, "31", "gini", None)).isEmpty()
    assert load_catalog(spark, f"{tmp_path}/rf").current("rf").n_trees == 3
    rejected_df = read_published(spark, f"{tmp_path}/rejected", "forms")
    assert_rows(rejected_df.select("form_id", "problem"), [(5, "max_depth")])


def test_promotion_is_atomic_and_requires_better_model(
    spark, ratings, catalog, tmp_path, monkeypatch
):
    def promote(*model_settings):
        report_df = promotion.retrain_and_promote(
            ratings, ratings, str(tmp_path), model_settings, test_layout=RATINGS_LAYOUT
        )
        return {row.model_kind: row for row in report_df.collect()}

    save_catalog(catalog, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(releases, "add_commit", lambda *args, **kwargs: 1 / 0)
        promote(BoostingSettings(2, 2))
    first = promote(BoostingSettings(2, 2))["gbt"]
    assert first.current_id == catalog.current("gbt").model_id
    assert first.promoted and first.served_correct == first.candidate_correct
    second = promote(BoostingSettings(1, 0))["gbt"]
    assert not second.promoted and second.served_correct == first.served_correct
    assert load_catalog(spark, str(tmp_path)).current("rf") == catalog.current("rf")


def test_evaluation_saves_confusion_matrix_and_report(
    spark, awkward, catalog, tmp_path
):
    test_df = read_table(spark, awkward, "test_rows")
    class_names = ClassNames("no", "yes")
    tables = evaluation.evaluate_model(
        test_df, catalog, "gbt", str(tmp_path), names=class_names
    )
    overall = tables["metrics"].first()
    cells = [
        (*classes, overall[cell]) for cell, classes in metrics.CONFUSION_CELLS.items()
    ]
    assert_rows(read_published(spark, str(tmp_path), "confusion_matrix"), cells)
    positive_df = read_published(spark, str(tmp_path), "report").filter("line = 'yes'")
    assert_rows(
        positive_df,
        [
            (
                "yes",
                overall.precision,
                overall.recall,
                overall.f1,
                overall.tp + overall.fn,
            )
        ],
    )


def test_classification_report_matches_known_values(spark):
    counts_df = create_literal_table(
        spark, "tn bigint, fp bigint, fn bigint, tp bigint", [(3, 0, 1, 0)]
    )
    expected = [
        ("Shouldn't Read", 0.75, 1.0, 6 / 7, 3),
        ("Should Read", 0.0, 0.0, 0.0, 1),
        ("accuracy", None, None, 0.75, 4),
        ("macro avg", 0.375, 0.5, 3 / 7, 4),
        ("weighted avg", 0.5625, 0.75, 9 / 14, 4),
    ]
    assert_rows(metrics.classification_report(counts_df), expected)


def test_publishing_quarantines_corrupt_dumps_and_replaces_previous_output(
    spark, tmp_path
):
    def publish(*dumps):
        publishing.publish_documents(
            create_literal_table(spark, SCHEMAS["model_dumps"], dumps), str(tmp_path)
        )

    publish((9, "rf", MODEL_DUMP))
    # The corrupt dumps are synthetic test data.
    publish(
        (1, "rf", MODEL_DUMP),
        (2, "rf", None),
        (3, "rf", ""),
        (4, "rf", MODEL_DUMP[:-1]),
        (4, "rf", MODEL_DUMP[:-1]),
    )
    index_df, corrupt_df, documents_df = (
        read_published(spark, str(tmp_path), name)
        for name in ("index", "damaged", "documents")
    )
    assert_rows(index_df, [(1, 0, 1.0, 2, 7), (1, 1, 0.1, 0, 1), (1, 2, 1e-4, 1, 3)])
    assert_rows(corrupt_df, [(2, "missing"), (3, "empty"), (4, "cut_off")])
    leaves = [
        {"name": value, "type": side, "is_prediction": True, "children": []}
        for value, side in [(0.0, "left"), (1.0, "right")]
    ]
    assert json.loads(sorted_rows(documents_df)[-1][-1]) == [
        {"name": "feature_1 <= 0.5", "type": "root", "children": leaves}
    ]


def test_score_quantile_rank_error_is_within_one_percent(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored_df = current_models(spark, folder).score_each(
        read_valid_test_rows(spark, folder), "book_title"
    )
    grouped_df = scored_df.groupBy("model_kind", "should_read").agg(
        collect_list("probability")
    )
    sorted_scores = {
        (kind, label): sorted(scores) for kind, label, scores in grouped_df.collect()
    }
    quantiles = approx_score_quantiles(spark, folder).collect()
    assert len(quantiles) == 5 * len(sorted_scores) == 20
    for kind, label, percentile, n, probability in quantiles:
        scores = sorted_scores[kind, label]
        n_below = bisect_left(scores, probability)
        n_at_or_below = bisect_right(scores, probability)
        assert n == len(scores) and n_below < n_at_or_below
        assert (
            n_below <= (percentile + 1) * n / 100
            and n_at_or_below >= (percentile - 1) * n / 100
        )


def test_invalid_upload_records_are_quarantined(spark, catalog, tmp_path):
    csv_files = [
        (1, "Book-Title,Should-Read\nOwl,1\nOwl\n,1\nOwl,2"),
        (2, "a,b\n1,2"),
        (3, ""),
    ]
    records_df = split_records(
        create_literal_table(spark, "file_id bigint, csv_text string", csv_files)
    )
    tables = evaluation.evaluate_uploads(records_df, catalog, str(tmp_path))
    rejected = [
        (1, "Owl", "malformed"),
        (1, ",1", "incomplete"),
        (1, "Owl,2", "bad_label"),
    ]
    assert_rows(tables["rejected"], [*rejected, (2, "1,2", "missing_column")])
    assert_rows(
        tables["metrics"].select("file_id", "status", "n"),
        [(1, "ok", 1), (2, "missing_column", 0), (3, "missing_column", 0)] * 2,
    )
