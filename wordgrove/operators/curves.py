"""Validation curves for ensemble size and depth, computed by truncating the current models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    posexplode_outer,
    sequence,
    try_divide,
    when,
)

from wordgrove.functions.scores import logistic_loss, predicted_class
from wordgrove.operators import metrics
from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.cleaning import add_placeholder_row
from wordgrove.operators.diagnostics import count_outcomes_by_model
from wordgrove.operators.scoring import Scorer
from wordgrove.operators.trees import with_positions
from wordgrove.settings import BOOSTED, FOREST
from wordgrove.sources.scratch import materialize

# Small ensembles often tie at exactly 0.5; floating-point error must not break the tie.
_VOTE_TOLERANCE = 1e-12
_LOSS_TOLERANCE = 1e-9


def forest_size_curve(text_counts: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Evaluate the forest's first ``n_trees`` trees for every value of ``n_trees``."""
    margin = col("raw") / col("n_trees") - 0.5
    predictions = _compute_staged_scores(text_counts, catalog, FOREST).withColumn(
        "prediction", predicted_class(margin, _VOTE_TOLERANCE)
    )
    return _with_accuracy(metrics.weighted_outcome_counts(predictions, ["n_trees"]))


def forest_depth_curve(text_counts: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Evaluate the forest with its trees pruned to each possible ``max_depth``.

    Each pruned forest is scored as a separate model in which the nodes at that depth are leaves.
    """
    forest = catalog.current(FOREST)
    forest_nodes = catalog.described_nodes().filter(col("model_id") == forest.model_id)
    nodes = materialize(with_positions(forest_nodes), "forest")
    forest_depth = nodes.agg(F.max("depth")).first()[0] or 0

    at_max_depth = col("depth") == col("model_id")
    pruned_nodes = nodes.withColumn(
        "model_id", explode(sequence("depth", lit(forest_depth)))
    ).withColumns(
        {
            name: when(at_max_depth, -1).otherwise(col(name))
            for name in ("left_child", "right_child")
        }
    )
    scorer = Scorer(
        [forest._replace(model_id=depth) for depth in range(forest_depth + 1)],
        pruned_nodes,
    )
    max_depth = col("model_id").cast("int").alias("max_depth")
    return _with_accuracy(
        count_outcomes_by_model(text_counts, scorer).select(
            max_depth, *metrics.CONFUSION_CELLS
        )
    )


def boosting_curve(text_counts: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Compute ``log_loss`` per boosting iteration; ``is_best`` flags the early stopping point."""
    margin = col("raw")
    n_positive = col("n_positive")
    n_negative = col("n_rows") - n_positive
    loss = n_positive * logistic_loss(margin) + n_negative * logistic_loss(-margin)
    curve = (
        _compute_staged_scores(text_counts, catalog, BOOSTED)
        .groupBy("model_id", "n_trees")
        .agg(
            F.sum("n_rows").alias("n"),
            F.sum(when(margin > 0, n_positive).otherwise(n_negative)).alias(
                "n_correct"
            ),
            try_divide(F.sum(loss), F.sum("n_rows")).alias("log_loss"),
        )
    )
    # These window partitions are small: one row per tree.
    model_window = Window.partitionBy("model_id")
    is_near_min = (
        col("log_loss") <= F.min("log_loss").over(model_window) + _LOSS_TOLERANCE
    )
    best_n_trees = F.min(when(col("near_least"), col("n_trees"))).over(model_window)
    return curve.withColumn("near_least", is_near_min).select(
        "n_trees",
        "n",
        "n_correct",
        "log_loss",
        col("n_trees").eqNullSafe(best_n_trees).alias("is_best"),
    )


def _compute_staged_scores(
    text_counts: DataFrame, catalog: ModelCatalog, kind: str
) -> DataFrame:
    """Compute each text's cumulative ``raw`` score for every ``n_trees`` in a single traversal."""
    scorer = Scorer.current(catalog, [kind])
    return (
        scorer.with_running_scores(
            scorer.for_each_model(add_placeholder_row(text_counts)), "text"
        )
        .select("*", posexplode_outer("running_scores").alias("tree_no", "raw"))
        .withColumn("n_trees", col("tree_no") + 1)
    )


def _with_accuracy(counts: DataFrame) -> DataFrame:
    return metrics.binary_metrics(counts).drop("precision", "recall", "f1")
