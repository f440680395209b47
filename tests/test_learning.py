"""Tests that training queries use the expected rows and meet model quality thresholds."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.comparing import assert_rows, sorted_rows
from tests.row_by_row import RowByRow
from wordgrove.queries import training


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def result_of(request, spark, folder):
    """Run the selected tests' queries concurrently; yield a function to get results by name."""
    selected_tests = [
        item for item in request.session.items if "result_of" in item.fixturenames
    ]
    query_names = [item.callspec.params["query"] for item in selected_tests]
    pool = ThreadPoolExecutor(3)
    futures = {
        name: pool.submit(getattr(training, name), spark, folder)
        for name in query_names
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


def parametrize_query(query):
    return pytest.mark.parametrize("query", [query])


@pytest.fixture(scope="module")
def rows(folder):
    return brute_force.clean_ratings(
        sorted_rows(pq.read_table(f"{folder}/book_ratings.parquet"))
    )


@pytest.fixture(scope="module")
def held_out(rows):
    return [row for row in rows if brute_force.is_held_out(row[0])]


def n_features(rows):
    return len(brute_force.frequent_terms(title for _, title, _ in rows))


def assert_evaluation_metrics(result, rows, min_accuracy):
    assert result.n_test == result.tn + result.fp + result.fn + result.tp == len(rows)
    assert (
        result.n_positive == result.tp + result.fn == sum(label for *_, label in rows)
    )
    assert result.accuracy == (result.tp + result.tn) / len(rows) >= min_accuracy


@parametrize_query("train_forest")
def test_train_forest(result_of, query, rows):
    trees = result_of(query).orderBy("tree_no").collect()
    assert [(tree.tree_no, tree.tree_weight) for tree in trees] == [
        (i, 1.0) for i in range(20)
    ]
    assert len({tree.rules for tree in trees}) > 10
    for tree in trees:
        assert (
            tree.depth == brute_force.depth_of(brute_force.parse_rules(tree.rules)) <= 5
        )
        assert (tree.n_rows, tree.accuracy) == (len(rows), trees[0].accuracy)
    assert trees[0].accuracy >= 0.58


@parametrize_query("train_boosted")
def test_train_boosted_rules_reproduce_reported_accuracy(
    result_of, query, folder, rows
):
    saved_terms = sorted_rows(pq.read_table(f"{folder}/saved_terms.parquet"))
    terms = [
        term for vocab_id, _, term in saved_terms if vocab_id == saved_terms[-1][0]
    ]
    trees = result_of(query).orderBy("tree_no").collect()
    parsed_trees = [
        (tree.tree_weight, brute_force.parse_rules(tree.rules)) for tree in trees
    ]

    def predict(title):
        counts = brute_force.word_counts(title)
        return (
            sum(
                w * brute_force.find_leaf(tree, counts, terms)[1]
                for w, tree in parsed_trees
            )
            > 0
        )

    accuracy = brute_force.mean(predict(title) == label for _, title, label in rows)
    assert [tree.tree_weight for tree in trees] == [1.0] + [0.1] * 19
    for tree in trees:
        assert (tree.n_rows, tree.n_features, tree.accuracy) == (
            len(rows),
            len(terms),
            accuracy,
        )
    assert accuracy >= 0.65


@parametrize_query("run_train_requests")
def test_run_train_requests(result_of, query, rows):
    models = result_of(query).collect()
    assert sorted(model.model_kind for model in models) == ["gbt", "rf"]
    for model in models:
        assert model.depth <= model.max_depth and model.n_rows == len(rows)
        assert model.accuracy >= 0.57


@parametrize_query("prepare_train_test")
def test_prepare_train_test(result_of, query, rows, held_out):
    boosted, forest = result_of(query).orderBy("model_kind").collect()
    assert_evaluation_metrics(boosted, held_out, 0.64)
    assert_evaluation_metrics(forest, held_out, 0.58)
    assert (forest.n_train, forest.n_features) == (len(rows), n_features(rows))


@parametrize_query("retrain_and_promote")
def test_retrain_and_promote(result_of, query, folder, rows):
    boosted, forest = result_of(query).orderBy("model_kind").collect()
    metrics_by_model_id = {row[0]: row for row in RowByRow(folder).rank_saved_models()}
    for result, min_accuracy in ((boosted, 0.63), (forest, 0.57)):
        _, kind, n, tn, _, _, tp, *_ = metrics_by_model_id[result.current_id]
        assert (result.model_kind, result.n_test, result.current_correct) == (
            kind,
            n,
            tn + tp,
        )
        assert (result.n_train, result.n_features) == (len(rows), n_features(rows))
        assert result.candidate_correct >= min_accuracy * n
        assert result.served_correct == max(
            result.current_correct, result.candidate_correct
        )


@pytest.mark.parametrize(
    "query, min_area", [("holdout_forest", 0.65), ("holdout_boosted", 0.71)]
)
def test_holdout(result_of, held_out, query, min_area):
    scored = result_of(query).collect()
    assert_rows(
        [row[:2] for row in scored], [(row_id, label) for row_id, _, label in held_out]
    )
    assert all(row.prediction == (row.probability > 0.5) for row in scored)
    assert (
        brute_force.roc_area([(row.probability, row.should_read) for row in scored])
        >= min_area
    )


@pytest.mark.parametrize(
    "query, min_best", [("tune_forest", 0.62), ("tune_boosted", 0.64)]
)
def test_tuning(result_of, held_out, query, min_best):
    results = sorted(
        result_of(query).collect(), key=lambda row: (-row.accuracy, row[:3])
    )
    assert len({result[:3] for result in results}) == 8
    assert [result.is_best for result in results] == [True] + [False] * 7
    for result in results:
        assert_evaluation_metrics(result, held_out, min_best if result.is_best else 0.5)


@parametrize_query("cross_validate_models")
def test_cross_validation_tests_each_row_once(result_of, query, rows):
    results = result_of(query).collect()
    assert_rows(
        [r[:2] for r in results],
        [(kind, fold) for kind in ("rf", "gbt") for fold in range(3)],
    )
    for result in results:
        fold_rows = {
            row for row in rows if brute_force.key_hash(row[0]) % 3 == result.fold
        }
        assert_evaluation_metrics(result, fold_rows, 0.62)
        assert result.n_features == n_features(set(rows) - fold_rows)


@parametrize_query("compare_stop_word_models")
def test_compare_stop_word_models(result_of, query, folder, rows, held_out):
    baseline, filtered = result_of(query).orderBy("stop_mode").collect()
    terms = set(
        brute_force.frequent_terms(title for _, title, _ in set(rows) - set(held_out))
    )
    stop_words = {
        word.lower()
        for word, in sorted_rows(pq.read_table(f"{folder}/stop_words.parquet"))
    }
    assert (baseline.n_features, filtered.n_features) == (
        len(terms),
        len(terms - stop_words),
    )
    assert_evaluation_metrics(baseline, held_out, 0.61)
    assert_evaluation_metrics(filtered, held_out, 0.61)


@parametrize_query("compare_holdout_keys")
def test_compare_holdout_keys(result_of, query, rows, held_out):
    by_row, by_title = result_of(query).orderBy("held_out_by").collect()
    assert_evaluation_metrics(by_row, held_out, 0.6)
    assert_evaluation_metrics(
        by_title, [row for row in rows if brute_force.is_held_out(row[1])], 0.55
    )


@parametrize_query("compare_training_engines")
def test_compare_training_engines(result_of, query, held_out):
    results = result_of(query).collect()
    expected_pairs = [
        (engine, kind) for engine in ("mllib", "sparse") for kind in ("gbt", "rf")
    ]
    assert (
        sorted((result.engine, result.model_kind) for result in results)
        == expected_pairs
    )
    assert len({result[1:] for result in results if result.model_kind == "rf"}) == 2
    for result in results:
        assert_evaluation_metrics(result, held_out, 0.62)


@parametrize_query("train_save_predict")
def test_save_load_round_trip_preserves_predictions(result_of, query, folder, rows):
    requests = set(sorted_rows(pq.read_table(f"{folder}/title_requests.parquet")))
    predictions = result_of(query).collect()
    assert len(predictions) == len(requests)
    assert all(row.fitted_probability == row.loaded_probability for row in predictions)
    score_by_id = {row.request_id: row.loaded_probability for row in predictions}
    for kind in ("rf", "gbt"):
        scores = {
            title: score_by_id[request_id]
            for request_id, _, requested_kind, title in requests
            if requested_kind == kind
        }
        assert scores.pop(None, None) is None
        assert (
            brute_force.roc_area([(scores[t], y) for _, t, y in rows if t in scores])
            >= 0.65
        )


def test_classify_documents(spark, data_dir):
    scored = training.classify_documents(spark, str(data_dir / "sf0.1")).collect()
    assert all(brute_force.is_held_out(row.doc_id) for row in scored)
    true_positives = sum(row.toxic and row.prediction for row in scored)
    assert (
        2 * true_positives / sum(row.toxic + row.prediction for row in scored) >= 0.45
    )


@pytest.mark.parametrize(
    "query, fit",
    [
        ("fit_single_tree", brute_force.gini_tree),
        ("fit_boosted_stumps", brute_force.boosted_stumps),
    ],
)
def test_deterministic_models_match_brute_force(result_of, rows, query, fit):
    terms = brute_force.frequent_terms(title for _, title, _ in rows)
    labeled_counts = [
        (brute_force.word_counts(title), label) for _, title, label in rows
    ]
    assert_rows(result_of(query), fit(labeled_counts, terms))
