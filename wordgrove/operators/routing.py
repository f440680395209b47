"""Route texts through saved trees, using a broadcast for small models and joins otherwise."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wordgrove.errors import MissingModelError
from wordgrove.functions.literals import look_up
from wordgrove.functions.text import count_occurrences
from wordgrove.operators import tree_walk
from wordgrove.operators.catalog import NODE_KEY
from wordgrove.operators.joins import join_results
from wordgrove.sources.scratch import RollingTable, materialize
from wordgrove.sources.small_tables import (
    broadcast_if_small,
    collect_if_small,
    collect_small_table,
)

# A packed node takes about 50 bytes in every Python worker.
MAX_BROADCAST_NODES = 2_000_000

# The number of trees for each model id.
TreeCounts = Mapping[int, int]


class RoutingInput(NamedTuple):
    """Input columns for tree traversal: the model id and the tokens to route.

    ``lower_text`` may be set if ``words`` are its tokens under the default tokenizer. A string is
    much faster to transfer to a Python worker than a token array, and easy to deduplicate there.
    """

    model_id: Column
    words: Column
    lower_text: Column | None = None


class LeafAggregation(NamedTuple):
    """An aggregation over the leaves a row reaches, with an implementation for each router."""

    spark_type: str
    arrow_type: pa.DataType
    from_batch: Callable
    from_leaves: Callable[[Column], Column]


def _cumulative_sums(leaves: Column) -> Column:
    def append_sum(sums: Column, vote: Column) -> Column:
        running_total = coalesce(try_element_at(sums, lit(-1)), lit(0.0))
        return array_append(sums, running_total + vote)

    return aggregate(leaves["vote"], array().cast("array<double>"), append_sum)


RAW_SCORE = LeafAggregation(
    "double",
    pa.float64(),
    tree_walk.raw_score,
    lambda leaves: aggregate(
        leaves["vote"], lit(0.0), lambda total, vote: total + vote
    ),
)
RUNNING_SCORES = LeafAggregation(
    "array<double>", pa.list_(pa.float64()), tree_walk.running_scores, _cumulative_sums
)
LEAVES = LeafAggregation(
    "array<int>",
    pa.list_(pa.int32()),
    tree_walk.leaves,
    lambda leaves: leaves["node_no"],
)


class BroadcastRouter:
    """Routes rows map-side using broadcast models. Avoids shuffle and skew; supports streaming."""

    def __init__(
        self, spark: SparkSession, nodes: pa.Table, tree_counts: TreeCounts
    ) -> None:
        nodes = nodes.sort_by([(name, "ascending") for name in NODE_KEY])
        ids, packed = nodes["model_id"].to_numpy(), {}
        for model_id, n_trees in tree_counts.items():
            model_nodes = nodes[
                ids.searchsorted(model_id) : ids.searchsorted(model_id, "right")
            ]
            splits = model_nodes.filter(pc.field("left_child") >= 0)
            _validate_model_complete(
                model_id,
                n_trees,
                len(model_nodes),
                len(splits),
                splits["term"].null_count,
            )
            packed[model_id] = tree_walk.pack_nodes(model_nodes)
        self._models = spark.sparkContext.broadcast(packed)

    def route(
        self,
        df: DataFrame,
        leaf_agg: LeafAggregation,
        inputs: Mapping[str, RoutingInput],
    ) -> DataFrame:
        """Add the result of ``leaf_agg`` for each entry in ``inputs``, named after its key."""
        models = self._models
        from_batch = leaf_agg.from_batch
        arrow_type = leaf_agg.arrow_type
        walk_batch = tree_walk.walk_batch

        @arrow_udf(leaf_agg.spark_type)
        def walk_trees(texts: pa.Array, model_ids: pa.Array) -> pa.Array:
            return walk_batch(models.value, from_batch, arrow_type, texts, model_ids)

        def apply_udf(input_cols: RoutingInput) -> Column:
            texts = (
                input_cols.words
                if input_cols.lower_text is None
                else input_cols.lower_text
            )
            return walk_trees(texts, input_cols.model_id.cast("bigint"))

        return df.withColumns(
            {name: apply_udf(input_cols) for name, input_cols in inputs.items()}
        )


class JoinRouter:
    """Routes distinct token arrays with one join per tree level, keeping nodes in a DataFrame."""

    def __init__(self, nodes: DataFrame, tree_counts: TreeCounts) -> None:
        self._nodes = materialize(nodes, "nodes")
        self._tree_counts = tree_counts
        is_split = col("left_child") >= 0
        node_counts = self._nodes.groupBy("model_id").agg(
            count("*"), count_if(is_split), count_if(is_split & col("term").isNull())
        )
        count_rows = collect_small_table(
            node_counts, len(tree_counts), "models"
        ).to_pylist()
        counts_by_model = {row.pop("model_id"): row.values() for row in count_rows}
        for model_id, n_trees in tree_counts.items():
            _validate_model_complete(
                model_id, n_trees, *counts_by_model.get(model_id, (0, 0, 0))
            )

    def route(
        self,
        df: DataFrame,
        leaf_agg: LeafAggregation,
        inputs: Mapping[str, RoutingInput],
    ) -> DataFrame:
        """Add the result of ``leaf_agg`` for each entry in ``inputs``, named after its key."""
        join_key = ["_words", "_model_id"]
        for name, input_cols in inputs.items():
            df = df.withColumns(
                {"_words": input_cols.words, "_model_id": input_cols.model_id}
            )
            leaf_df = self._reach(
                df.select(join_key).dropna().distinct().toDF("words", "model_id")
            )
            results = leaf_df.select(
                "words", "model_id", leaf_agg.from_leaves(col("leaves"))
            )
            df = join_results(
                df.drop(name), results.toDF(*join_key, name), join_key
            ).drop(*join_key)
        return df

    def _reach(self, inputs_df: DataFrame) -> DataFrame:
        """Return the ``leaves`` for each pair of ``words`` and ``model_id``, in tree order."""
        spark = inputs_df.sparkSession
        goes_right = count_occurrences(col("words"), col("term")) > col("threshold")
        child = when(goes_right, col("right_child")).otherwise(col("left_child"))
        frontier, leaf_dfs = self._at_roots(inputs_df), []
        with RollingTable(spark, "walk") as step_table, RollingTable(
            spark, "visited"
        ) as node_table:
            while not leaf_dfs or not frontier.isEmpty():
                # The join is skewed toward a few nodes, so broadcast the active nodes if they fit.
                active_keys = frontier.select(NODE_KEY).distinct()
                active_nodes = self._nodes.join(active_keys, NODE_KEY, "left_semi")
                nodes = broadcast_if_small(
                    node_table.replace(active_nodes), MAX_BROADCAST_NODES
                )
                joined = frontier.join(nodes, NODE_KEY).withColumn("child", child)
                step = step_table.replace(
                    joined.select("words", *NODE_KEY, "vote", "child")
                )
                leaf_dfs.append(materialize(step.filter("child < 0"), "leaves"))
                frontier = step.filter("child >= 0").select(
                    "words", "model_id", "tree_no", col("child").alias("node_no")
                )
        leaves = sort_array(collect_list(struct("tree_no", "node_no", "vote")))
        return (
            reduce(DataFrame.unionByName, leaf_dfs)
            .groupBy("words", "model_id")
            .agg(leaves.alias("leaves"))
        )

    def _at_roots(self, inputs_df: DataFrame) -> DataFrame:
        """Explode each input into one row per tree root, then repartition to spread the fan-out."""
        n_trees = look_up(col("model_id"), self._tree_counts, "int")
        root_cols = {
            "tree_no": explode(sequence(lit(0), n_trees - 1)),
            "node_no": lit(0),
        }
        return inputs_df.withColumns(root_cols).repartition("words", "tree_no")


def choose_router(
    nodes: DataFrame, tree_counts: TreeCounts
) -> BroadcastRouter | JoinRouter:
    """Choose a router by model size, given the catalog's described nodes and the tree counts."""
    nodes = nodes.filter(col("model_id").isin(list(tree_counts))).select(
        *NODE_KEY, "left_child", "right_child", "term", "threshold", "vote"
    )
    collected_nodes = collect_if_small(nodes, MAX_BROADCAST_NODES)
    if collected_nodes is None:
        return JoinRouter(nodes, tree_counts)
    return BroadcastRouter(nodes.sparkSession, collected_nodes, tree_counts)


def _validate_model_complete(
    model_id: int, n_trees: int, n_nodes: int, n_splits: int, n_missing_terms: int
) -> None:
    if not n_trees or n_nodes != 2 * n_splits + n_trees:
        raise MissingModelError(f"model {model_id} lacks some or all of its nodes")
    if n_missing_terms:
        raise MissingModelError(
            f"the vocabulary of model {model_id} is missing or too short"
        )
