"""Random forests (Breiman, 2001) and gradient boosting (Friedman, 2001) on sparse counts.

Both build on :mod:`wordgrove.operators.tree_growth`. All randomness comes from hashing the seed
and the data, so training is deterministic across clusters and task retries.
"""

from __future__ import annotations

import math
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    coalesce,
    col,
    exp,
    explode,
    expr,
    get,
    greatest,
    lead,
    left,
    length,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wordgrove.errors import InsufficientTrainingDataError
from wordgrove.functions.hashing import in_random_subset, poisson
from wordgrove.functions.impurity import IMPURITIES
from wordgrove.functions.literals import literal_array
from wordgrove.functions.vectors import mark_feature, mark_threshold
from wordgrove.operators.examples import TrainingSet
from wordgrove.operators.features import fit_features
from wordgrove.operators.split_choice import SplitRule
from wordgrove.operators.tree_growth import TreeGrower, prepare_samples
from wordgrove.session import create_iterative_session
from wordgrove.settings import BoostingSettings, ForestSettings, VocabularySettings
from wordgrove.sources.scratch import RollingTable, materialize

# Number of forest trees trained together, sharing each pass over the examples.
TREES_PER_PASS = 50
# Boosting caches margins after each tree and checkpoints at this interval to truncate the lineage.
TREES_PER_CHECKPOINT = 5
# Target partition size. Boosting makes many short passes, so it uses as few partitions as needed.
MARKS_PER_PARTITION = 250_000

_LEAST_SQUARES = SplitRule("variance", relative_tolerance=1e-9)


def grow_forest(training: TrainingSet, settings: ForestSettings) -> DataFrame:
    """Train a random forest and return its nodes in the ``saved_nodes`` schema, minus the model id.

    As in MLlib, a subtree whose leaves all predict the same class is pruned to a single leaf.
    """
    n_features = len(training.features.terms)
    subset_size = (
        math.ceil(math.sqrt(n_features)) if settings.num_trees > 1 else n_features
    )

    def in_feature_subset(candidate: Column, *node_key: Column) -> Column:
        feature = mark_feature(candidate)
        return in_random_subset(
            feature, n_features, subset_size, lit(settings.seed), *node_key
        )

    spark = training.examples.sparkSession
    rule = _classification_split_rule(settings.impurity)
    with TreeGrower(
        spark, rule, settings.max_depth, training.n_marks, in_feature_subset
    ) as grower:
        for first_tree in range(0, settings.num_trees, TREES_PER_PASS):
            n_trees = min(TREES_PER_PASS, settings.num_trees - first_tree)
            grower.grow(
                _bootstrap(training, first_tree, n_trees, settings.seed), n_trees
            )
    return _to_stored_nodes(
        _prune_redundant_splits(grower.nodes()),
        prediction=(_mean() > 0.5).cast("double"),
        impurity=IMPURITIES[settings.impurity](_mean()),
        statistics=array(col("weight") - col("total"), "total"),
    )


def grow_boosted(training: TrainingSet, settings: BoostingSettings) -> DataFrame:
    """Train boosted trees and return the nodes in the ``saved_nodes`` schema, minus the model id."""
    variance = col("squares") / col("weight") - F.pow(_mean(), 2)
    return _to_stored_nodes(
        _boost(training, _LEAST_SQUARES, settings),
        prediction=_mean(),
        impurity=greatest(variance, lit(0.0)),
        statistics=array("weight", "total", "squares"),
    )


def fit_presence_tree(
    text_counts: DataFrame,
    max_depth: int = 5,
    impurity: str = "gini",
    vocabulary: VocabularySettings = VocabularySettings(),
) -> DataFrame:
    """Fit a decision tree on term presence using all rows and terms; return a readable node table.

    A node's ``path`` encodes the branches from the root, where ``R`` means the term is present.
    Ties go to the term that sorts first. Subtrees that predict a single class are pruned to a leaf.
    """
    settings = ForestSettings(1, max_depth, impurity)
    training = _build_presence_training_set(text_counts, vocabulary)
    rule = _classification_split_rule(settings.impurity)
    sums = _class_sums(col("n_rows"), col("n_positive"))
    with TreeGrower(
        text_counts.sparkSession, rule, settings.max_depth, training.n_marks
    ) as grower:
        grower.grow(
            prepare_samples(training.examples).withColumns(
                {"slot": _root_slot(), **sums}
            )
        )
    return _prune_redundant_splits(grower.nodes()).select(
        "path",
        _lookup_split_term(training).alias("term"),
        col("weight").cast("bigint").alias("n_rows"),
        col("total").cast("bigint").alias("n_positive"),
        (_mean() > 0.5).cast("int").alias("prediction"),
    )


def fit_presence_stumps(
    text_counts: DataFrame,
    n_stumps: int = 10,
    step_size: float = 0.1,
    vocabulary: VocabularySettings = VocabularySettings(),
) -> DataFrame:
    """Fit boosted decision stumps on term presence; return each stump's term and leaf values."""
    settings = BoostingSettings(n_stumps, 1, step_size)
    training = _build_presence_training_set(text_counts, vocabulary)
    rule = replace(_LEAST_SQUARES, min_gain=-math.inf)
    nodes = _boost(training, rule, settings)
    if nodes.filter("mark IS NOT NULL").isEmpty():
        raise InsufficientTrainingDataError(
            "no term splits the rows: every candidate is in all of them"
        )

    weight = get(literal_array(settings.tree_weights, "double"), col("tree_no"))
    return nodes.groupBy("tree_no", weight.alias("tree_weight")).agg(
        F.max(_lookup_split_term(training)).alias("term"),
        F.max(when(col("path") == "L", _mean())).alias("left_value"),
        F.max(when(col("path") == "R", _mean())).alias("right_value"),
    )


def _mean() -> Column:
    return col("total") / col("weight")


def _root_slot() -> Column:
    return lit(0).cast("bigint")


def _classification_split_rule(impurity: str) -> SplitRule:
    return SplitRule(impurity, tolerance=1e-12)


def _class_sums(n_rows: Column, n_positive: Column) -> dict[str, Column]:
    """Return the sufficient statistics for a sample with binary (0/1) targets."""
    total = n_positive.cast("double")
    return {"weight": n_rows.cast("double"), "total": total, "squares": total}


def _bootstrap(
    training: TrainingSet, first_tree: int, n_trees: int, seed: int
) -> DataFrame:
    """Replicate each example per tree with Poisson bootstrap weights, recomputed on every pass."""
    n_positive = col("n_positive")
    hash_keys = [col("identity"), col("slot") + first_tree]
    sampled_counts = {
        "negatives": poisson(col("n_rows") - n_positive, *hash_keys, lit(0)),
        "positives": poisson(n_positive, *hash_keys, lit(1)),
    }
    samples = (
        prepare_samples(training.examples)
        .withColumn("identity", xxhash64(lit(seed), "marks"))
        .withColumn("slot", explode(literal_array(range(n_trees), "bigint")))
        .withColumns(sampled_counts)
        .withColumns(_class_sums(col("negatives") + col("positives"), col("positives")))
    )
    # Exclude zero-weight samples by setting their slot to null. A filter would be pushed down and
    # evaluate the Poisson sampling twice.
    slot = when(col("weight") > 0, col("slot")).alias("slot")
    return samples.select("marks", slot, "weight", "total", "squares")


def _boost(
    training: TrainingSet, rule: SplitRule, settings: BoostingSettings
) -> DataFrame:
    """Fit trees sequentially to the negative gradient of the logistic loss."""
    margin = col("margin")
    n_positive = col("n_positive")
    n_negative = col("n_rows") - n_positive

    def build_target_stats(pos_target: Column, neg_target: Column) -> dict[str, Column]:
        return {
            "slot": _root_slot(),
            "weight": col("n_rows").cast("double"),
            "total": n_positive * pos_target + n_negative * neg_target,
            "squares": n_positive * F.pow(pos_target, 2)
            + n_negative * F.pow(neg_target, 2),
        }

    label_stats = build_target_stats(lit(1.0), lit(-1.0))
    gradient_stats = build_target_stats(
        4 / (1 + exp(2 * margin)), -4 / (1 + exp(-2 * margin))
    )
    base_cols = ["marks", "n_rows", "n_positive"]
    examples = prepare_samples(training.examples).select(
        *base_cols, lit(0.0).alias("margin")
    )
    n_partitions = (training.n_tokens + training.n_examples) // MARKS_PER_PARTITION + 1
    spark = examples.sparkSession
    cached: list[DataFrame] = []
    with (
        RollingTable(
            create_iterative_session(spark, n_partitions), "margins"
        ) as checkpoint,
        TreeGrower(spark, rule, settings.max_depth, training.n_marks) as grower,
        ExitStack() as cleanup,
    ):
        cleanup.callback(lambda: [df.unpersist() for df in cached])
        for tree_no, weight in enumerate(settings.tree_weights):
            # The first checkpoint also keeps concurrent fits from sharing a cache entry.
            if tree_no % TREES_PER_CHECKPOINT == 0:
                examples = checkpoint.replace(examples)
            # Cache so that targets are computed once per tree. This also prevents constant folding
            # of the root slot, which would inline each tree's first split into the generated code
            # and force a recompile.
            samples = examples.withColumns(gradient_stats if tree_no else label_stats)
            cached.append(samples.coalesce(n_partitions).persist())
            scored = grower.grow(cached[-1])
            examples = scored.select(
                *base_cols, (margin + weight * col("value")).alias("margin")
            )
            if len(cached) > 1:
                cached.pop(0).unpersist()
    return grower.nodes()


def _to_stored_nodes(
    nodes: DataFrame, prediction: Column, impurity: Column, statistics: Column
) -> DataFrame:
    """Convert nodes to the storage schema, numbered per tree in pre-order (sorted by path)."""
    pre_order = Window.partitionBy("tree_no").orderBy("path")
    level_order = Window.partitionBy("tree_no").orderBy(length("path"), "path")
    # The left child follows its parent in pre-order; the right child follows it in level order.
    linked = (
        nodes.withColumn("node_no", row_number().over(pre_order) - 1)
        .withColumn("next_in_level", lead("node_no").over(level_order))
        .withColumn("right_no", lead("next_in_level").over(pre_order))
    )
    split = col("mark")
    stored = linked.select(
        "tree_no",
        "node_no",
        prediction.alias("prediction"),
        impurity.alias("impurity"),
        statistics.alias("impurity_stats"),
        col("weight").cast("bigint").alias("raw_count"),
        coalesce("gain", lit(-1.0)).alias("gain"),
        when(split.isNotNull(), col("node_no") + 1).otherwise(-1).alias("left_child"),
        when(split.isNotNull(), col("right_no")).otherwise(-1).alias("right_child"),
        coalesce(mark_feature(split), lit(-1)).alias("feature_index"),
        array_compact(array(mark_threshold(split))).alias("thresholds"),
    )
    return materialize(stored, "nodes")


def _build_presence_training_set(
    text_counts: DataFrame, vocabulary: VocabularySettings
) -> TrainingSet:
    """Build a training set of binary term-presence features, indexed in sorted term order."""
    text_counts = materialize(text_counts, "tally")
    fitted = fit_features(text_counts, vocabulary)
    training = TrainingSet.with_features(
        text_counts, replace(fitted, terms=tuple(sorted(fitted.terms)))
    )
    presence_candidates = F.filter(
        "marks", lambda candidate: mark_threshold(candidate) < 1
    )
    return replace(
        training, examples=training.examples.withColumn("marks", presence_candidates)
    )


def _lookup_split_term(training: TrainingSet) -> Column:
    return get(
        literal_array(training.features.terms, "string"), mark_feature(col("mark"))
    )


def _prune_redundant_splits(nodes: DataFrame) -> DataFrame:
    """Collapse each subtree whose leaves all predict the same class into a single leaf."""
    path = col("path")
    is_leaf = col("mark").isNull()
    path_prefixes = transform(sequence(lit(0), length(path)), lambda n: left(path, n))
    # Propagate each leaf's class to all nodes on its path. Each node also emits its own columns.
    exploded = nodes.select(
        "tree_no",
        struct(*nodes.columns).alias("node"),
        when(is_leaf, _mean() > 0.5).alias("is_positive"),
        explode(when(is_leaf, path_prefixes).otherwise(array(path))).alias("path"),
    )
    subtrees = exploded.groupBy("tree_no", "path").agg(
        any_value(when(col("node.path") == path, col("node")), True).alias("node"),
        F.min("is_positive").alias("least"),
        F.max("is_positive").alias("most"),
    )
    siblings = Window.partitionBy("tree_no", length(path), left(path, length(path) - 1))
    should_keep = (path == "") | (
        F.min("least").over(siblings) < F.max("most").over(siblings)
    )
    retained = subtrees.withColumn("stays", should_keep).filter("stays")
    split_cols = {
        name: when(expr("least < most"), col(name)) for name in ("mark", "gain")
    }
    return (
        retained.select("node.*", "least", "most")
        .withColumns(split_cols)
        .drop("least", "most")
    )
