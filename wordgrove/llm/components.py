"""Connected components of a graph stored as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from wordgrove.llm.spreading import salted_join
from wordgrove.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's minimum node, ``parent``.

    The minimum node itself is omitted. Each iteration hooks every node to its smallest neighbour,
    flattens the trees by pointer jumping, and contracts each tree to its root. The number of
    iterations is logarithmic, and each processes only the edges that still connect two trees.
    """
    edges = workspace.table(_normalize_edges(edges), "edges")
    roots = None
    while not edges.isEmpty():
        forest = workspace.table(
            edges.groupBy("node").agg(F.min("parent").alias("parent")), "hooks"
        )
        new_roots = _compress_paths(forest, workspace)
        if roots is None:
            roots = new_roots
        else:
            roots = workspace.table(
                relabel(roots, "parent", new_roots).unionByName(new_roots), "roots"
            )
        partly_relabeled = workspace.table(
            relabel(edges, "node", new_roots).filter("node != parent"), "edges"
        )
        if partly_relabeled.isEmpty():
            break
        edges = workspace.table(
            _normalize_edges(relabel(partly_relabeled, "parent", new_roots)), "edges"
        )
    return edges if roots is None else roots


def relabel(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    mapping = parents.select(col("node").alias(column), col("parent").alias("renamed"))
    joined = salted_join(df, mapping, [column], df.columns)
    return joined.withColumn(column, coalesce("renamed", column)).select(*df.columns)


def _compress_paths(forest: DataFrame, workspace: Workspace) -> DataFrame:
    """Point every node at the root of its tree."""
    while True:
        parent_nodes = forest.select(col("parent").alias("node")).distinct()
        inner_nodes = workspace.table(
            forest.join(parent_nodes, "node", "left_semi"), "inner-nodes"
        )
        if inner_nodes.isEmpty():
            return forest
        forest = workspace.table(relabel(forest, "parent", inner_nodes), "hooks")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "parent"
    )
    return edges.select(*endpoints).filter("node != parent").distinct()
