"""Evaluation and diagnostics for saved models on labelled data.

Most functions take text counts (:func:`wordgrove.operators.cleaning.aggregate_text_counts`),
so each distinct text is scored only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    percentile_approx,
    posexplode_outer,
    row_number,
    try_divide,
    when,
)

from wordgrove.functions.literals import literal_array
from wordgrove.functions.names import named
from wordgrove.functions.scores import predicted_class
from wordgrove.functions.text import count_occurrences
from wordgrove.operators import metrics
from wordgrove.operators.catalog import (
    NODE_KEY,
    ModelCatalog,
    get_latest_vocabulary,
    normalize_nodes,
)
from wordgrove.operators.cleaning import Layout, add_placeholder_row
from wordgrove.operators.routing import MAX_BROADCAST_NODES
from wordgrove.operators.sampling import first_rows
from wordgrove.operators.scoring import Scorer
from wordgrove.operators.trees import build_ancestor_paths
from wordgrove.settings import BOOSTED, FOREST
from wordgrove.sources.scratch import materialize
from wordgrove.sources.small_tables import broadcast_if_small

KIND_PREFIXES = {FOREST: "forest_", BOOSTED: "boosted_"}

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Number of score buckets. Ranking within buckets bounds the distinct scores each task sorts.
_SCORE_RANGES = 4096


def count_outcomes_by_model(text_counts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute confusion matrix counts per ``model_id`` and ``model_kind``."""
    scored_df = scorer.score_each(add_placeholder_row(text_counts), "text")
    return metrics.weighted_outcome_counts(scored_df, ["model_id", "model_kind"])


def rank_models(text_counts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute each model's metrics and its rank by F1 (``place``)."""
    metrics_df = metrics.binary_metrics(count_outcomes_by_model(text_counts, scorer))
    ranked_df = first_rows(metrics_df, [desc("f1"), "model_id"], len(scorer.models))
    return ranked_df.select(*metrics_df.columns, "place")


def compare_model_kinds(df: DataFrame, scorer: Scorer, by: Sequence[str]) -> DataFrame:
    """Compare forest and boosted predictions for ``text`` against ``label`` within each group."""
    scored_df = scorer.score_side_by_side(df, "text", KIND_PREFIXES)
    forest_correct = col("forest_prediction") == col("label")
    boosted_correct = col("boosted_prediction") == col("label")
    counts = scored_df.groupBy(*by).agg(
        count(forest_correct).alias("n"),
        count_if(forest_correct & boosted_correct).alias("both_right"),
        count_if(forest_correct & ~boosted_correct).alias("only_forest"),
        count_if(~forest_correct & boosted_correct).alias("only_boosted"),
        count_if(~forest_correct & ~boosted_correct).alias("both_wrong"),
    )
    correct_diff = col("only_forest") - col("only_boosted")
    return counts.withColumns(
        {
            "winner": when(correct_diff > 0, FOREST)
            .when(correct_diff < 0, BOOSTED)
            .otherwise("tie"),
            "agreement": try_divide(col("both_right") + col("both_wrong"), "n"),
        }
    )


def sweep_thresholds(
    text_counts: DataFrame, scorer: Scorer, percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute metrics per model kind and ``threshold_percent``, predicting 1 only above it."""
    scored_df = scorer.score_each(add_placeholder_row(text_counts), "text")
    exploded_df = scored_df.withColumn(
        "threshold_percent", explode(literal_array(percents, "int"))
    )
    predictions = exploded_df.withColumn(
        "prediction",
        predicted_class(col("probability"), col("threshold_percent") / 100),
    )
    counts = metrics.weighted_outcome_counts(
        predictions, ["model_kind", "threshold_percent"]
    )
    return metrics.binary_metrics(counts)


def ranking_quality(
    text_counts: DataFrame, scorer: Scorer, decimals: int = 9
) -> DataFrame:
    """Compute the exact ROC AUC (``roc_area``) and ``average_precision`` per model kind.

    Scores that are equal after rounding are treated as ties. AUC is null if either class is
    absent, and average precision is null if there are no positive rows.
    """
    score = F.round("probability", decimals).alias("score")
    score_counts = (
        scorer.score_each(add_placeholder_row(text_counts), "text")
        .groupBy("model_kind", score)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive"))
    )
    score_counts = materialize(score_counts, "scores")
    score_counts = score_counts.withColumn("range", floor(col("score") * _SCORE_RANGES))
    count_cols = ("n_rows", "n_positive")
    across_buckets = Window.partitionBy("model_kind").orderBy(desc("range"))
    bucket_offsets = score_counts.groupBy("model_kind", "range").agg(
        *[
            (F.sum(F.sum(c)).over(across_buckets) - F.sum(c)).alias(f"higher_{c}")
            for c in count_cols
        ]
    )
    within_bucket = Window.partitionBy("model_kind", "range").orderBy(desc("score"))
    cumulative_counts = score_counts.join(
        bucket_offsets, ["model_kind", "range"]
    ).withColumns(
        {
            f"{c}_so_far": col(f"higher_{c}") + F.sum(c).over(within_bucket)
            for c in count_cols
        }
    )
    positives = col("n_positive")
    negatives = col("n_rows") - col("n_positive")
    concordant_pairs = F.sum(negatives * (col("n_positive_so_far") - positives / 2))
    precision_sum = F.sum(positives * try_divide("n_positive_so_far", "n_rows_so_far"))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return cumulative_counts.groupBy("model_kind").agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        try_divide(concordant_pairs, total_pairs).alias("roc_area"),
        try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
    )


def get_most_misclassified_texts(
    text_counts: DataFrame, scorer: Scorer, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` texts with the most misclassified rows per model kind.

    Spark pushes the row number limit below the shuffle, so each window partition receives only
    the local top N rows from each task.
    """
    n_negative = col("n_rows") - col("n_positive")
    n_wrong = when(col("prediction") == 1, n_negative).otherwise(col("n_positive"))
    rank_window = Window.partitionBy("model_kind").orderBy(desc("n_wrong"), "text")
    return (
        scorer.score_each(text_counts, "text")
        .withColumn("n_wrong", n_wrong)
        .withColumn("place", row_number().over(rank_window))
        .filter((col("place") <= top_n) & (col("n_wrong") > 0))
        .select("model_kind", "place", "text", "prediction", "n_rows", "n_wrong")
    )


def score_quantiles(
    clean_df: DataFrame,
    layout: Layout,
    scorer: Scorer,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute approximate percentiles of ``probability`` per model kind and true class."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        scorer.score_each(clean_df, layout.text)
        .groupBy("model_kind", named(layout.label))
        .agg(
            count("*").alias("n"),
            percentile_approx("probability", fractions, _QUANTILE_ACCURACY).alias(
                "probability"
            ),
        )
    )
    pairs = arrays_zip(
        literal_array(percentiles, "int").alias("percentile"), "probability"
    )
    return quantiles.select(
        "model_kind", named(layout.label), "n", inline(pairs)
    ).select("model_kind", named(layout.label), "percentile", "n", "probability")


def count_rows_per_leaf(text_counts: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Count the total and positive rows that reach each leaf of the current models."""
    scorer = Scorer.current(catalog)
    leaf_counts = (
        scorer.with_leaves(scorer.for_each_model(text_counts), "text")
        .select("*", posexplode_outer("leaves").alias("tree_no", "node_no"))
        .groupBy(*NODE_KEY)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive"))
    )
    leaves = (
        _filter_scorer_nodes(scorer, normalize_nodes(catalog.nodes))
        .filter("is_leaf")
        .select(*NODE_KEY)
    )
    return (
        leaves.join(leaf_counts, NODE_KEY, "left")
        .fillna(0, ["n_rows", "n_positive"])
        .withColumn("positive_share", try_divide("n_positive", "n_rows"))
    )


def count_decision_path_terms(
    df: DataFrame, key_col: str, text_col: str, catalog: ModelCatalog
) -> DataFrame:
    """Count, per row and term, the trees where a split on the term sends the row to the right.

    Each row is explained by the current model of its ``model_kind``. A leaf determines its
    decision path, so paths are computed once per leaf rather than once per row.
    """
    scorer = Scorer.current(catalog)
    paths = build_ancestor_paths(
        _filter_scorer_nodes(scorer, catalog.described_nodes()), "term"
    )
    right_branches = materialize(
        paths.filter("goes_right").select(*NODE_KEY, "term").distinct(), "turns"
    )
    return (
        scorer.with_leaves(scorer.for_asked_kind(df), text_col)
        .withColumn("words", scorer.words(text_col))
        .select(
            key_col,
            "model_id",
            "words",
            posexplode_outer("leaves").alias("tree_no", "node_no"),
        )
        .join(broadcast_if_small(right_branches, MAX_BROADCAST_NODES), NODE_KEY)
        .groupBy(
            key_col,
            "term",
            count_occurrences(col("words"), col("term")).alias("term_count"),
        )
        .agg(count("*").cast("int").alias("n_trees"))
    )


def check_model_staleness(text_counts: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Measure the impact of scoring each model on vectors built from the latest vocabulary.

    A split is stale if its feature index now maps to a different term or to none. ``n_flipped``
    counts the rows whose prediction would change.
    """
    latest_vocab = get_latest_vocabulary(catalog.terms).toDF(
        "feature_index", "new_term"
    )
    # Tokens are never empty, so an index outside the latest vocabulary always has a count of 0.
    nodes = (
        catalog.described_nodes()
        .join(latest_vocab, "feature_index", "left")
        .fillna({"new_term": ""})
    )
    split_counts = nodes.groupBy("model_id").agg(
        count_if(~col("is_leaf")).alias("n_splits"),
        count_if(col("term") != col("new_term")).alias("n_stale_splits"),
    )

    baseline_scorer = Scorer.every_model(catalog)
    remapped_scorer = Scorer(catalog.history, nodes.withColumn("term", col("new_term")))
    scored_df = baseline_scorer.score_each(add_placeholder_row(text_counts), "text")
    scored_df = remapped_scorer.score(
        scored_df.withColumnRenamed("prediction", "intended"), "text"
    )
    n_flipped = when(col("prediction") != col("intended"), col("n_rows")).otherwise(0)
    flip_counts = scored_df.groupBy("model_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(n_flipped).alias("n_flipped")
    )
    return split_counts.join(flip_counts, "model_id")


def _filter_scorer_nodes(scorer: Scorer, nodes: DataFrame) -> DataFrame:
    return nodes.filter(
        col("model_id").isin([model.model_id for model in scorer.models])
    )
