"""Inspect saved ensembles: tree structure, decision rules, JSON exports and term importance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    format_string,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from wordgrove.functions.numbers import format_decimal
from wordgrove.functions.tree_text import format_tree_rules, tree_to_json
from wordgrove.operators.catalog import (
    NODE_KEY,
    TREE_KEY,
    ModelCatalog,
    normalize_nodes,
    explode_trees,
)
from wordgrove.settings import FOREST

PRINTED_DECIMALS = 6


def build_ancestor_paths(nodes: DataFrame, *split_columns: str) -> DataFrame:
    """Return one row per node and ancestor: ``split_no``, ``goes_right`` and ``split_columns``.

    In pre-order, a subtree is a contiguous range of node numbers. It ends at the first leaf with
    the same number of pending right branches as its root. Two window functions find that leaf,
    which avoids one self-join per level.
    """
    delta = when(col("is_leaf"), -1).otherwise(1)
    n_pending = (
        F.sum(delta).over(Window.partitionBy(*TREE_KEY).orderBy("node_no")) - delta
    )
    lookahead_window = Window.partitionBy(*TREE_KEY, "to_come").orderBy(desc("node_no"))
    subtree_end = F.min(when(col("is_leaf"), col("node_no"))).over(lookahead_window)
    return (
        nodes.withColumn("to_come", n_pending)
        .withColumn("last_no", subtree_end)
        .filter(~col("is_leaf"))
        .withColumnRenamed("node_no", "split_no")
        .withColumn("node_no", explode(sequence(col("split_no") + 1, "last_no")))
        .withColumn("goes_right", col("node_no") >= col("right_child"))
        .select(*NODE_KEY, "split_no", "goes_right", *split_columns)
    )


def side_of_parent() -> Column:
    """Derive ``'root'``, ``'left'`` or ``'right'`` from pre-order ``node_no`` and ``parent_no``."""
    parent_no = col("parent_no")
    return (
        when(parent_no.isNull(), "root")
        .when(parent_no == col("node_no") - 1, "left")
        .otherwise("right")
    )


def with_positions(nodes: DataFrame) -> DataFrame:
    """Add ``parent_no``, ``side`` and ``depth``. Left means the parent's condition is true."""
    positions = (
        build_ancestor_paths(nodes)
        .groupBy(*NODE_KEY)
        .agg(
            F.max("split_no").alias("parent_no"), count("*").cast("int").alias("depth")
        )
    )
    return nodes.join(positions, NODE_KEY, "left").withColumns(
        {"side": side_of_parent(), "depth": coalesce("depth", lit(0))}
    )


def node_table(catalog: ModelCatalog) -> DataFrame:
    """Return every node with its position in the tree and its split term."""
    return with_positions(catalog.described_nodes()).select(
        *NODE_KEY,
        "parent_no",
        "side",
        "depth",
        "is_leaf",
        "feature_index",
        "term",
        "threshold",
        "prediction",
        "gain",
        "tree_weight",
    )


def leaf_rules(catalog: ModelCatalog) -> DataFrame:
    """Return each leaf's decision ``rule``, such as ``novel > 0.5 AND the <= 1.5``."""
    nodes = catalog.described_nodes()
    comparison = when(col("goes_right"), ">").otherwise("<=")
    condition = concat_ws(" ", "term", comparison, format_decimal(col("threshold"), 1))
    path = sort_array(collect_list(struct("split_no", condition.alias("condition"))))
    paths = (
        build_ancestor_paths(nodes, "term", "threshold")
        .groupBy(*NODE_KEY)
        .agg(path.alias("path"))
    )
    conditions = coalesce("path.condition", array())
    return (
        nodes.filter("is_leaf")
        .join(paths, NODE_KEY, "left")
        .select(
            *NODE_KEY,
            array_join(conditions, " AND ").alias("rule"),
            size(conditions).alias("n_conditions"),
            "prediction",
            "raw_count",
        )
    )


def tree_index(catalog: ModelCatalog) -> DataFrame:
    """Return one row per tree with its weight, depth, size and root split term."""
    return (
        with_positions(catalog.described_nodes())
        .groupBy(*TREE_KEY, "model_kind", "tree_weight")
        .agg(
            F.max("depth").alias("depth"),
            count("*").alias("n_nodes"),
            count_if("is_leaf").alias("n_leaves"),
            count_distinct("feature_index").alias("n_terms"),
            F.max(when(col("node_no") == 0, col("term"))).alias("root_term"),
        )
    )


def tree_documents(nodes: DataFrame) -> DataFrame:
    """Serialize each stored tree as a nested JSON ``document`` for a tree viewer."""
    trees = _group_nodes_by_tree(nodes, PRINTED_DECIMALS)
    return trees.select(*TREE_KEY, tree_to_json(col("nodes")).alias("document"))


def printed_trees(
    models: DataFrame, nodes: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Format each tree as If/Else ``rules``, and as ``tree_text``, which adds a header line.

    If ``decimals`` is None, numbers keep full precision so that they round-trip through parsing.
    """
    weight = _format_number(col("tree_weight"), decimals)
    header = format_string("  Tree %d (weight %s):\n", "tree_no", weight)
    return (
        _group_nodes_by_tree(nodes, decimals)
        .join(explode_trees(models), TREE_KEY)
        .withColumn("rules", format_tree_rules(col("nodes")))
        .select(
            *TREE_KEY,
            "tree_weight",
            array_max("nodes.depth").alias("depth"),
            "rules",
            concat(header, "rules").alias("tree_text"),
        )
    )


def term_importance(catalog: ModelCatalog) -> DataFrame:
    """Compute each term's feature importance as its share of the model's impurity reduction.

    Gains are normalized per tree for forests, so trees count equally, but not for boosted trees.
    """
    splits = catalog.described_nodes().filter(~col("is_leaf"))
    tree_gains = splits.groupBy(*TREE_KEY, "model_kind", "term").agg(
        count("*").alias("n_splits"),
        F.sum(col("gain") * col("raw_count")).alias("worth"),
    )
    normalized_gain = try_divide(
        "worth", F.sum("worth").over(Window.partitionBy(*TREE_KEY))
    )
    gain = when(col("model_kind") == FOREST, normalized_gain).otherwise(col("worth"))
    term_gains = (
        tree_gains.withColumn("worth", gain)
        .groupBy("model_id", "term")
        .agg(
            F.sum("n_splits").alias("n_splits"),
            count("*").alias("n_trees"),
            F.sum("worth").alias("worth"),
        )
    )
    importance = try_divide(
        "worth", F.sum("worth").over(Window.partitionBy("model_id"))
    )
    return term_gains.withColumn("importance", importance).drop("worth")


def _format_number(number: Column, decimals: int | None) -> Column:
    return (
        number.cast("string") if decimals is None else format_decimal(number, decimals)
    )


def _group_nodes_by_tree(nodes: DataFrame, decimals: int | None) -> DataFrame:
    """Collect each tree's ``nodes`` in pre-order. A group is no larger than its rendered text."""
    threshold = _format_number(col("threshold"), None if decimals is None else 1)
    number = when(
        col("is_leaf"), _format_number(col("prediction"), decimals)
    ).otherwise(threshold)
    node = struct(
        "node_no", "parent_no", "depth", "feature_index", number.alias("number")
    )
    return (
        with_positions(normalize_nodes(nodes))
        .groupBy(*TREE_KEY)
        .agg(sort_array(collect_list(node)).alias("nodes"))
    )
