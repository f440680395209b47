"""Parse model dumps in MLlib's ``toDebugString`` format into DataFrames.

A dump consists of a header line containing ``numTrees=N,`` followed by N trees::

      Tree 0 (weight 1.0):
        If (feature 12 <= 0.5)
         Predict: 0.25
        Else (feature 12 > 0.5)
         Predict: -7.5E-4
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    col,
    lag,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from wordgrove.functions.tree_text import ROOT_INDENT, tree_to_json
from wordgrove.operators.trees import side_of_parent

_TREE_START = "\n  Tree "
# Matches an If line through its threshold, or a Predict line. Else lines are redundant.
_NODE_LINE = r"\n( ++(?:If|Predict)[^)\r\n]++)"


def find_malformed_dumps(dumps: DataFrame) -> DataFrame:
    """Return the ``dump_id`` and ``problem`` of each missing, empty or truncated dump."""
    text = col("dump_text")
    problem = (
        when(text.isNull(), "missing").when(text == "", "empty").otherwise("cut_off")
    )
    return (
        dumps.filter(~_is_complete_dump(text))
        .select("dump_id", problem.alias("problem"))
        .distinct()
    )


def dump_nodes(dumps: DataFrame) -> DataFrame:
    """Parse complete dumps into one row per split or leaf, with its parent, side and depth."""
    nodes = _parse_trees(dumps).select(
        "dump_id",
        "tree_no",
        "tree_weight",
        posexplode_outer("nodes").alias("node_no", "node"),
    )
    # In pre-order, nodes at each depth form sibling pairs, and the left child follows its parent.
    depth_window = Window.partitionBy("dump_id", "tree_no", "depth").orderBy("node_no")
    is_left = row_number().over(depth_window) % 2 == 1
    left_node_no = when(is_left, col("node_no")).otherwise(
        lag("node_no").over(depth_window)
    )
    is_split = col("feature_index").isNotNull()
    node_value = col("number").try_cast("double")
    return (
        nodes.select("*", "node.*")
        .withColumn("parent_no", when(col("depth") > 0, left_node_no - 1))
        .select(
            "dump_id",
            "tree_no",
            "node_no",
            "parent_no",
            side_of_parent().alias("side"),
            "depth",
            col("feature_index").try_cast("int").alias("feature_index"),
            when(is_split, node_value).alias("threshold"),
            when(~is_split, node_value).alias("prediction"),
            "tree_weight",
        )
    )


def dumps_to_documents(dumps: DataFrame) -> DataFrame:
    """Parse complete dumps into one row per tree, with its size and nested JSON ``document``."""
    return _parse_trees(dumps).select(
        "dump_id",
        "tree_no",
        "tree_weight",
        array_max("nodes.depth").alias("depth"),
        size("nodes").cast("bigint").alias("n_nodes"),
        tree_to_json(col("nodes")).alias("document"),
    )


def _is_complete_dump(text: Column) -> Column:
    """Check that a dump is complete by comparing its leaf and split counts.

    A complete tree with N splits has N + 1 leaves, while a truncated tree has at most N.
    """

    def count_matches(substr: str) -> Column:
        return (octet_length(text) - octet_length(replace(text, lit(substr)))) / len(
            substr
        )

    header = substring_index(text, "\n", 1)
    n_trees = regexp_extract(header, r"numTrees=([0-9]+),", 1).try_cast("bigint")
    is_complete = text.endswith("\n") & (
        count_matches("  Predict: ") == count_matches("  If (") + n_trees
    )
    return is_complete.eqNullSafe(True)


def _parse_trees(dumps: DataFrame) -> DataFrame:
    """Parse each tree into a ``nodes`` array in dump order, keeping numeric values as strings.

    Deduplication is per tree, so the same shuffle also distributes a large dump across tasks.
    """

    def parse_node(line: Column) -> Column:
        content = ltrim(line)
        feature_index = substring_index(substring_index(content, " ", 3), " ", -1)
        return struct(
            (length(line) - length(content) - ROOT_INDENT).alias("depth"),
            when(content.startswith("If"), feature_index).alias("feature_index"),
            substring_index(line, " ", -1).alias("number"),
        )

    sections = posexplode(split("dump_text", _TREE_START)).alias(
        "piece_no", "tree_text"
    )
    trees = (
        dumps.filter(_is_complete_dump(col("dump_text")))
        .select("dump_id", sections)
        .filter(col("piece_no") > 0)
        .withColumn("tree_no", substring_index("tree_text", " ", 1).try_cast("int"))
        .dropDuplicates(["dump_id", "tree_no"])
    )
    weight = regexp_extract("tree_text", r"\(weight ([^)]+)\)", 1)
    return trees.select(
        "dump_id",
        "tree_no",
        weight.try_cast("double").alias("tree_weight"),
        transform(regexp_extract_all("tree_text", lit(_NODE_LINE)), parse_node).alias(
            "nodes"
        ),
    )
