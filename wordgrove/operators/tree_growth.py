"""Grow decision trees on sparse word counts, with one aggregation per tree level.

Each example is encoded as a set of *marks*, the IDs of the candidate splits that send it to the
right child; see :func:`wordgrove.functions.vectors.marks`. Grouping a node's examples by mark gives
the right-child statistics of every candidate split, and the left-child statistics follow by
subtraction. The cost is proportional to the number of tokens and independent of vocabulary size.

A node's index within its level is its *slot*. The roots have slots 0, 1, 2, ..., and the
children of slot ``s`` have slots ``2s`` and ``2s + 1``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    lpad,
    pmod,
    shiftright,
    struct,
    translate,
    when,
)

from wordgrove.operators.joins import join_results
from wordgrove.operators.split_choice import (
    ALL_SAMPLES_MARK,
    LEVEL_SCHEMA,
    SUMS,
    SplitRule,
    with_left_children,
)
from wordgrove.sources.scratch import RollingTable, materialize

# These thresholds only select the execution strategy; they do not affect the resulting trees.
# Histograms bounded by this row count are collected to the driver; others stay on the executors.
MAX_FETCHED_CELLS = 1_000_000
# Levels with up to this many slots are inlined in the query plan; wider levels are joined.
MAX_INLINE_SLOTS = 4_096
MAX_BROADCAST_LEVEL = 1_000_000

# Fields needed to route a sample through a node: the split's mark and each child's mean target.
_TURN = ["mark", "left_mean", "right_mean"]
_TURNS = "array<struct<mark: bigint, left_mean: double, right_mean: double>>"


def prepare_samples(examples: DataFrame) -> DataFrame:
    """Append ``ALL_SAMPLES_MARK`` to ``marks``. Call this before replicating examples per tree."""
    return examples.withColumn("marks", concat("marks", array(lit(ALL_SAMPLES_MARK))))


class TreeGrower:
    """Grows trees level by level. Use it as a context manager so its checkpoint is cleaned up.

    ``n_marks`` is the number of distinct marks in the samples. ``may_use(mark, tree_no, node)``
    optionally filters a node's candidate splits; ``node`` is an ID that is unique within the tree.
    """

    def __init__(
        self,
        spark: SparkSession,
        rule: SplitRule,
        max_depth: int,
        n_marks: int,
        may_use: Callable[[Column, Column, Column], Column] | None = None,
    ) -> None:
        self._spark = spark
        self._rule = rule
        self._max_depth = max_depth
        self._nodes_at_once = MAX_FETCHED_CELLS // (n_marks + 1)
        self._may_use = may_use
        self._sums = [F.sum(name).alias(name) for name in SUMS]
        self._checkpoint = RollingTable(spark, "growing")
        self._n_trees = 0
        self._fetched: list[pa.Table] = []
        self._written: list[DataFrame] = []

    def __enter__(self) -> TreeGrower:
        return self

    def __exit__(self, *_: object) -> None:
        self._checkpoint.close()

    def grow(self, samples: DataFrame, n_trees: int = 1) -> DataFrame:
        """Grow ``n_trees`` more trees in shared passes; return samples with their leaf ``value``.

        Each sample needs the ``marks`` from :func:`prepare_samples`, the ``slot`` of its tree's
        root, its ``weight`` as a row count, and the sum (``total``) and sum of squares
        (``squares``) of those rows' targets.
        """
        other_cols = [name for name in samples.columns if name != "slot"]
        samples = samples.selectExpr("*", "0D AS value")
        n_nodes = n_trees
        parent_histogram = None
        was_joined = False
        for depth in range(max(self._max_depth, 1)):
            # Inlined levels are cheap to recompute, but checkpoint after a join so it runs once.
            if was_joined:
                samples = self._checkpoint.replace(samples)
            level, parent_histogram = self._choose_splits(
                samples, depth, n_nodes, parent_histogram
            )
            was_joined = n_trees << depth > MAX_INLINE_SLOTS
            samples, split_expr, n_splits = (
                self._join if was_joined else self._inline
            )(samples, level, depth)
            # The slot becomes null once a sample reaches a leaf.
            samples = samples.selectExpr(
                f"{split_expr} AS turn", "slot", "value", *other_cols
            ).selectExpr(
                "2 * slot + int(array_contains(marks, turn.mark)) AS slot",
                "if(array_contains(marks, turn.mark), turn.right_mean,"
                " coalesce(turn.left_mean, value)) AS value",
                *other_cols,
            )
            if not (n_nodes := 2 * n_splits):
                break
        self._n_trees += n_trees
        return samples

    def nodes(self) -> DataFrame:
        """Return all nodes so far: ``tree_no``, ``path``, the three sums, ``mark`` and ``gain``.

        ``path`` encodes the branches from the root as ``L`` and ``R``. Leaves have a null mark.
        """
        self._write_fetched()
        depth = col("depth")
        slot = col("slot")
        mark = col("mark")
        node_sums, right_sums = (
            [col(prefix + name) for name in SUMS] for prefix in ("", "right_")
        )

        def build_leaf(side: int, sums: list[Column]) -> Column:
            return when(
                mark.isNotNull() & (depth == self._max_depth - 1),
                _node_struct(depth + 1, 2 * slot + side, sums, lit(None), lit(None)),
            )

        # Leaves at max depth have no aggregation pass, so derive their sums from their parents.
        node_and_leaves = array(
            _node_struct(depth, slot, node_sums, mark, col("gain")),
            build_leaf(
                0, [total - right for total, right in zip(node_sums, right_sums)]
            ),
            build_leaf(1, right_sums),
        )
        nodes = reduce(DataFrame.unionByName, self._written).select(
            "first_tree", inline(node_and_leaves)
        )
        path_bits = F.right(lpad(F.bin(slot), 64, "0"), depth)
        return nodes.filter(slot.isNotNull()).select(
            (col("first_tree") + expr("shiftright(slot, depth)"))
            .cast("int")
            .alias("tree_no"),
            translate(path_bits, "01", "LR").alias("path"),
            *SUMS,
            "mark",
            "gain",
        )

    def _choose_splits(
        self,
        samples: DataFrame,
        depth: int,
        n_nodes: int,
        parent_histogram: pa.Table | None,
    ) -> tuple[pa.Table | DataFrame, pa.Table | None]:
        """Return a level's nodes with their splits, and its histogram if the next level can use it.

        Given a parent histogram, only right children are aggregated and left children are derived
        by subtraction. Right children hold the samples that contain a split's term, which are a
        small fraction of the data.
        """
        if n_nodes > self._nodes_at_once:
            rule = self._rule
            n_groups = n_nodes // max(self._nodes_at_once, 1) + 1
            groups = self._count(samples, depth).groupBy(pmod(F.hash("slot"), n_groups))
            return (
                groups.applyInArrow(lambda group: rule.choose(group), LEVEL_SCHEMA),
                None,
            )
        histogram = self._count(
            samples, depth, only_right=parent_histogram is not None
        ).toArrow()
        if parent_histogram is not None:
            histogram = with_left_children(histogram, parent_histogram)
        return self._rule.choose(histogram), None if self._may_use else histogram

    def _count(
        self, samples: DataFrame, depth: int, only_right: bool = False
    ) -> DataFrame:
        predicate = "slot % 2 = 1" if only_right else "slot IS NOT NULL"
        exploded_df = samples.selectExpr(
            "slot", *SUMS, f"explode(if({predicate}, marks, NULL)) AS mark"
        )
        if not self._max_depth:
            exploded_df = exploded_df.filter(col("mark") == ALL_SAMPLES_MARK)
        elif self._may_use:
            slot = col("slot")
            mark = col("mark")
            level_width = 1 << depth
            tree_no = shiftright(slot, depth) + self._n_trees
            is_candidate = self._may_use(
                mark, tree_no, level_width + slot % level_width
            )
            exploded_df = exploded_df.filter((mark == ALL_SAMPLES_MARK) | is_candidate)
        return exploded_df.groupBy("slot", "mark").agg(*self._sums)

    def _inline(
        self, samples: DataFrame, level: pa.Table | DataFrame, depth: int
    ) -> tuple[DataFrame, str, int]:
        """Buffer a narrow level on the driver and inline its splits as a constant lookup array."""
        level = level.toArrow() if isinstance(level, DataFrame) else level
        for name, value in {"first_tree": self._n_trees, "depth": depth}.items():
            level = level.append_column(name, pa.array([value] * len(level), "int32"))
        self._fetched.append(level)
        if sum(map(len, self._fetched)) > MAX_INLINE_SLOTS:
            self._write_fetched()

        splits = dict(zip(level["slot"].to_pylist(), level.select(_TURN).to_pylist()))
        splits_json = json.dumps(
            [splits.get(slot) for slot in range(max(splits, default=0) + 1)]
        )
        split_expr = f"get(from_json('{splits_json}', '{_TURNS}'), int(slot))"
        return samples, split_expr, len(level) - level["mark"].null_count

    def _join(
        self, samples: DataFrame, level: pa.Table | DataFrame, depth: int
    ) -> tuple[DataFrame, str, int]:
        """Materialize a wide level and join each sample to its node's split."""
        level = (
            level
            if isinstance(level, DataFrame)
            else self._spark.createDataFrame(level)
        )
        tagged_df = level.withColumns(
            {"first_tree": lit(self._n_trees), "depth": lit(depth)}
        )
        materialized_df = RollingTable(self._spark, "level").replace(tagged_df)
        self._written.append(materialized_df)
        n_nodes, n_splits = materialized_df.agg(count("*"), count("mark")).first()
        splits = materialized_df.select("slot", struct(*_TURN).alias("turn"))
        if n_nodes <= MAX_BROADCAST_LEVEL:
            return samples.join(broadcast(splits), "slot", "left"), "turn", n_splits
        return join_results(samples, splits, ["slot"]), "turn", n_splits

    def _write_fetched(self) -> None:
        if self._fetched:
            levels = pa.concat_tables(
                self._fetched, promote_options="default"
            ).combine_chunks()
            coalesced_df = self._spark.createDataFrame(levels).coalesce(1)
            self._written.append(materialize(coalesced_df, "levels"))
            self._fetched = []


def _node_struct(
    depth: Column, slot: Column, sums: list[Column], mark: Column, gain: Column
) -> Column:
    names = ("depth", "slot", *SUMS, "mark", "gain")
    return struct(
        *[v.alias(name) for name, v in zip(names, (depth, slot, *sums, mark, gain))]
    )
