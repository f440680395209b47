"""Tests comparing the training engines with brute-force references and with each other."""

import math
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests import brute_force
from tests.comparing import assert_rows, sorted_rows
from wordgrove.errors import (
    EmptyVocabularyError,
    InvalidSettingError,
    InsufficientTrainingDataError,
)
from wordgrove.operators import sparse_ensembles, training, tree_growth
from wordgrove.operators.cleaning import clean, aggregate_text_counts
from wordgrove.operators.examples import TrainingSet
from wordgrove.operators.features import FeatureModel
from wordgrove.operators.scoring import Scorer
from wordgrove.operators.training import fit_classifier
from wordgrove.operators.trees import printed_trees
from wordgrove.settings import BoostingSettings, ForestSettings, VocabularySettings
from wordgrove.sources.small_tables import create_literal_table

ENGINES = ["mllib", "sparse"]
ALL_TERMS_SETTINGS = VocabularySettings(min_df=1)


def create_label_counts(spark, *rows):
    return create_literal_table(
        spark, "text string, n_rows bigint, n_positive bigint", rows
    )


def predict_probabilities(classifier, tally):
    scorer = Scorer.every_model(classifier.as_catalog())
    return scorer.score_each(tally, "text").select("text", "probability")


@pytest.fixture(scope="module")
def tally(ratings):
    return aggregate_text_counts(clean(ratings))


@pytest.fixture(scope="module")
def training_set(tally):
    return TrainingSet.with_own_vocabulary(tally)


@pytest.fixture(scope="module")
def rows(awkward_rows):
    cleaned_rows = brute_force.clean_ratings(awkward_rows["book_ratings"])
    return [(brute_force.word_counts(title), label) for _, title, label in cleaned_rows]


def test_training_set_deduplicates_examples_and_preserves_row_count(training_set, rows):
    terms = training_set.features.terms
    assert training_set.n_rows == len(rows)
    assert training_set.n_examples == len(
        {tuple(c[term] for term in terms) for c, _ in rows}
    )


def test_presence_tree_matches_brute_force(tally, training_set, rows):
    expected = brute_force.gini_tree(rows, training_set.features.terms)
    assert len(expected) > 10
    assert_rows(sparse_ensembles.fit_presence_tree(tally), expected)


def test_presence_stumps_match_brute_force(tally, training_set, rows):
    expected = brute_force.boosted_stumps(rows, training_set.features.terms)
    assert_rows(sparse_ensembles.fit_presence_stumps(tally), expected)


def test_split_ties_are_broken_lexicographically_not_by_frequency(spark):
    label_counts = create_label_counts(
        spark, ("zebra zebra apple", 3, 3), ("other other", 1, 0), ("", 2, 0)
    )
    assert_rows(
        sparse_ensembles.fit_presence_tree(label_counts, vocabulary=ALL_TERMS_SETTINGS),
        [("", "apple", 6, 3, 0), ("L", None, 3, 0, 0), ("R", None, 3, 3, 1)],
    )
    stumps = sparse_ensembles.fit_presence_stumps(
        label_counts, 2, vocabulary=ALL_TERMS_SETTINGS
    )
    assert_rows(stumps.select("term"), [("apple",), ("apple",)])


def test_tree_with_identical_leaf_predictions_is_pruned_to_root(spark):
    label_counts = create_label_counts(spark, ("owl", 10, 9), ("tax", 10, 6))
    assert_rows(
        sparse_ensembles.fit_presence_tree(label_counts, vocabulary=ALL_TERMS_SETTINGS),
        [("", None, 20, 15, 1)],
    )


def test_stump_allows_zero_gain_but_requires_nonempty_children(spark):
    zero_gain_counts = create_label_counts(spark, ("all owl", 2, 1), ("all tax", 2, 1))
    stumps = sparse_ensembles.fit_presence_stumps(
        zero_gain_counts, 1, vocabulary=ALL_TERMS_SETTINGS
    )
    assert_rows(stumps, [(0, 1.0, "owl", 0.0, 0.0)])
    with pytest.raises(InsufficientTrainingDataError):
        sparse_ensembles.fit_presence_stumps(
            create_label_counts(spark, ("all", 4, 1)), 1, vocabulary=ALL_TERMS_SETTINGS
        )


@pytest.mark.parametrize("engine", ENGINES)
def test_boosted_leaf_values_equal_mean_targets(training_set, rows, engine):
    classifier = fit_classifier(training_set, BoostingSettings(4, 3, 0.3), engine)
    margins = [0.0] * len(rows)
    catalog = classifier.as_catalog()
    for tree in (
        printed_trees(catalog.models, catalog.nodes).orderBy("tree_no").collect()
    ):
        parsed = brute_force.parse_rules(tree.rules)
        assert tree.depth == brute_force.depth_of(parsed) == 3
        assert tree.tree_weight == (0.3 if tree.tree_no else 1.0)
        leaves = [
            brute_force.find_leaf(parsed, counts, training_set.features.terms)
            for counts, _ in rows
        ]
        targets_by_leaf = defaultdict(list)
        for leaf, target in zip(
            leaves,
            brute_force.boosting_targets([y for _, y in rows], margins, tree.tree_no),
        ):
            targets_by_leaf[leaf].append(target)
        for (_, value), leaf_targets in targets_by_leaf.items():
            assert value == pytest.approx(brute_force.mean(leaf_targets), abs=1e-9)
        margins = [
            margin + tree.tree_weight * value
            for margin, (_, value) in zip(margins, leaves)
        ]


def test_boosting_probabilities_match_across_engines(training_set, tally):
    classifiers = [
        fit_classifier(training_set, BoostingSettings(4, 2), engine)
        for engine in ENGINES
    ]
    assert_rows(
        *[predict_probabilities(classifier, tally) for classifier in classifiers]
    )


@pytest.mark.parametrize("engine", ENGINES)
def test_boosting_matches_worked_example(spark, engine):
    positives = [
        "The Night Garden",
        "Garden of the Owl",
        "Night Owl, Night Train",
        "A Garden Year",
    ]
    negatives = [
        "The Tax Manual",
        "Tax Tables: Vol. 2",
        "The Train Manual",
        "Garden Tax",
    ]
    label_counts = create_label_counts(
        spark, *[(title, 1, int(title in positives)) for title in positives + negatives]
    )
    examples = TrainingSet.with_own_vocabulary(
        label_counts, VocabularySettings(min_df=2)
    )
    assert examples.features.terms == (
        "garden",
        "the",
        "night",
        "tax",
        "manual",
        "owl",
        "train",
    )
    probabilities = dict(
        sorted_rows(
            predict_probabilities(
                fit_classifier(examples, BoostingSettings(2, 1), engine), label_counts
            )
        )
    )
    expected = [0.784429] * 4 + [0.086662, 0.129168, 0.699498, 0.129168]
    assert [probabilities[title] for title in positives + negatives] == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    "engine, impurity", [*zip(ENGINES * 2, ["gini"] * 2 + ["entropy"] * 2)]
)
def test_forest_bootstraps_rows_and_grows_diverse_trees(training_set, engine, impurity):
    classifier = fit_classifier(training_set, ForestSettings(12, 3, impurity), engine)
    nodes = {(node.tree_no, node.node_no): node for node in classifier.nodes.collect()}
    roots = [nodes[tree_no, 0] for tree_no in range(12)]
    # One title accounts for a third of the rows; sampling it as a unit would far exceed this bound.
    assert all(
        abs(r.raw_count - training_set.n_rows) < 5 * math.sqrt(training_set.n_rows)
        for r in roots
    )
    assert len({root.raw_count for root in roots}) > 6
    assert len({root.feature_index for root in roots}) > 2
    for node in nodes.values():
        if node.left_child >= 0:
            children = [
                nodes[node.tree_no, i] for i in (node.left_child, node.right_child)
            ]
            assert node.left_child == node.node_no + 1
            assert node.impurity_stats == [
                sum(c.impurity_stats[y] for c in children) for y in (0, 1)
            ]
            weighted_impurity = (
                sum(child.impurity * child.raw_count for child in children)
                / node.raw_count
            )
            assert node.gain == pytest.approx(node.impurity - weighted_impurity)


@pytest.mark.parametrize("engine", ENGINES)
def test_forest_depends_on_seed_not_partitioning(training_set, engine):
    repartitioned = replace(training_set, examples=training_set.examples.repartition(5))
    baseline = fit_classifier(training_set, ForestSettings(3, 2), engine).nodes
    assert_rows(
        fit_classifier(repartitioned, ForestSettings(3, 2), engine).nodes, baseline
    )
    reseeded = fit_classifier(training_set, ForestSettings(3, 2, seed=1), engine).nodes
    assert sorted_rows(reseeded) != sorted_rows(baseline)


def test_mllib_input_is_repartitioned_to_target_count_once(training_set, monkeypatch):
    original_fit = RandomForestClassifier.fit
    plans = []

    def record_plan(estimator, df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        assert df.count() == training_set.n_rows
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", record_plan)
    monkeypatch.setattr(training, "_partition_count", lambda n_cells: 23)
    fit_classifier(training_set, ForestSettings(2, 1), "mllib")
    assert re.findall(r"RepartitionByExpression .*, (\d+)\n", plans[0]).count("23") == 1


@pytest.mark.parametrize(
    "settings", [ForestSettings(3, 3), BoostingSettings(3, 2)], ids=str
)
@pytest.mark.parametrize("fetched_cells", [0, 10**6])
def test_size_limits_do_not_affect_trees(
    training_set, settings, fetched_cells, monkeypatch
):
    expected = fit_classifier(training_set, settings, "sparse").nodes.drop(
        "impurity_stats"
    )
    monkeypatch.setattr(tree_growth, "MAX_INLINE_SLOTS", 1)
    monkeypatch.setattr(tree_growth, "MAX_BROADCAST_LEVEL", 2)
    monkeypatch.setattr(tree_growth, "MAX_FETCHED_CELLS", fetched_cells)
    monkeypatch.setattr(sparse_ensembles, "TREES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(sparse_ensembles, "MARKS_PER_PARTITION", 10)
    monkeypatch.setattr(sparse_ensembles, "TREES_PER_PASS", 2)
    assert_rows(
        fit_classifier(training_set, settings, "sparse").nodes.drop("impurity_stats"),
        expected,
    )


def test_boosting_recovers_from_lost_cache_blocks(spark, training_set, monkeypatch):
    monkeypatch.setattr(sparse_ensembles, "TREES_PER_CHECKPOINT", 2)
    expected = fit_classifier(training_set, BoostingSettings(4, 2)).nodes
    jsc = spark.sparkContext._jsc
    original_grow = tree_growth.TreeGrower.grow
    evicted_rdd_ids = set()
    cached_before = set(jsc.getPersistentRDDs())

    def grow_and_evict_blocks(grower, samples):
        leaf_assignments = original_grow(grower, samples)
        for rdd_id in set(jsc.getPersistentRDDs()) - cached_before:
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.add(rdd_id)
        return leaf_assignments

    monkeypatch.setattr(tree_growth.TreeGrower, "grow", grow_and_evict_blocks)
    actual = fit_classifier(training_set, BoostingSettings(4, 2)).nodes
    assert_rows(actual.drop("impurity_stats"), expected.drop("impurity_stats"))
    assert len(evicted_rdd_ids) >= 4
    assert evicted_rdd_ids.isdisjoint(jsc.getPersistentRDDs())


@pytest.mark.parametrize("engine", ENGINES)
@pytest.mark.parametrize(
    "settings", [ForestSettings(3, 0), BoostingSettings(3, 0)], ids=str
)
def test_depth_zero_produces_single_leaf_trees(training_set, settings, engine):
    nodes = fit_classifier(training_set, settings, engine).nodes
    assert_rows(
        nodes.select("tree_no", "node_no", "left_child"), [(i, 0, -1) for i in range(3)]
    )


@pytest.mark.parametrize("engine", ENGINES)
@pytest.mark.parametrize("label", [0, 1])
def test_forest_fits_single_row(spark, engine, label):
    label_counts = create_label_counts(spark, ("owl", 1, label))
    examples = TrainingSet.with_features(label_counts, FeatureModel(("owl", "tax")))
    ((_, probability),) = sorted_rows(
        predict_probabilities(
            fit_classifier(examples, ForestSettings(), engine), label_counts
        )
    )
    assert probability == label


@pytest.mark.parametrize("engine", ENGINES)
def test_forest_prunes_sibling_leaves_with_identical_predictions(training_set, engine):
    classifier = fit_classifier(training_set, ForestSettings(8, 4), engine)
    nodes = {(node.tree_no, node.node_no): node for node in classifier.nodes.collect()}
    splits = [node for node in nodes.values() if node.left_child >= 0]
    assert len(nodes) == 2 * len(splits) + 8 > 20
    for split in splits:
        left, right = (
            nodes[split.tree_no, i] for i in (split.left_child, split.right_child)
        )
        assert (
            max(left.left_child, right.left_child) >= 0
            or left.prediction != right.prediction
        )


def test_training_set_rejects_empty_vocabulary_or_input(spark):
    with pytest.raises(EmptyVocabularyError):
        TrainingSet.with_own_vocabulary(create_label_counts(spark, ("owl", 99, 1)))
    with pytest.raises(InsufficientTrainingDataError):
        TrainingSet.with_features(create_label_counts(spark), FeatureModel(("owl",)))


@pytest.mark.parametrize(
    "kind, values",
    [
        (ForestSettings, {"num_trees": 0}),
        (ForestSettings, {"num_trees": 2.5}),
        (ForestSettings, {"max_depth": 31}),
        (ForestSettings, {"impurity": "variance"}),
        (BoostingSettings, {"max_iter": 2**31}),
        (BoostingSettings, {"max_depth": -1}),
        (BoostingSettings, {"step_size": 0}),
        (BoostingSettings, {"step_size": math.nan}),
        (VocabularySettings, {"min_df": -1}),
        (VocabularySettings, {"max_terms": 0}),
    ],
)
def test_settings_out_of_range_are_rejected(kind, values):
    with pytest.raises(InvalidSettingError, match=next(iter(values))):
        kind(**values)
