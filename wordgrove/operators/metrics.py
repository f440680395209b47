"""Binary classification metrics. Class 1 is positive.

A single aggregation computes the confusion counts ``tn``, ``fp``, ``fn`` and ``tp`` per group.
All metrics and reports are derived from those counts and preserve the grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from wordgrove.functions.names import named
from wordgrove.functions.numbers import ratio_or_zero
from wordgrove.functions.scores import READING_ADVICE, ClassNames

# Maps each confusion matrix cell to its (actual, predicted) class.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
METRIC_NAMES = ("accuracy", "precision", "recall", "f1")


def outcome_counts(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts per group, ignoring rows whose label or prediction is not 0 or 1."""
    label = named(label_col)
    prediction = named(prediction_col)
    return df.groupBy(*map(named, by)).agg(
        *[
            count_if((label == actual) & (prediction == predicted)).alias(cell)
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        ]
    )


def weighted_outcome_counts(
    scored_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts per group from per-text label counts with a ``prediction``."""
    class_counts = [col("n_rows") - col("n_positive"), col("n_positive")]
    sums = {
        cell: F.sum(when(col("prediction") == predicted, class_counts[actual]))
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }
    return scored_counts.groupBy(*by).agg(
        *[coalesce(total, lit(0)).alias(cell) for cell, total in sums.items()]
    )


def binary_metrics(counts: DataFrame) -> DataFrame:
    """Add the row count ``n``, accuracy, precision, recall and F1.

    For an empty group, accuracy is null and the other metrics are 0.
    """
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    n = tn + fp + fn + tp
    return counts.select(
        *_group_keys(counts),
        n.alias("n"),
        *CONFUSION_CELLS,
        try_divide(tp + tn, n).alias("accuracy"),
        *[metric.alias(name) for name, metric in _class_metrics(tp, fp, fn).items()],
    )


def confusion_matrix(counts: DataFrame, label_col: str = "label") -> DataFrame:
    """Return four rows per group, each with the actual class, ``prediction`` and count ``n``."""

    def build_row(cell: str) -> Column:
        actual, predicted = map(lit, CONFUSION_CELLS[cell])
        n = col(cell).alias("n")
        return struct(actual.alias(label_col), predicted.alias("prediction"), n)

    return counts.select(
        *_group_keys(counts), inline(array(*map(build_row, CONFUSION_CELLS)))
    )


def classification_report(
    counts: DataFrame, class_names: ClassNames = READING_ADVICE
) -> DataFrame:
    """Return five rows per group: both classes, accuracy (in ``f1``), macro and weighted avg."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    n_negative = tn + fp
    n_positive = tp + fn
    n = tn + fp + fn + tp
    negative = _class_metrics(tn, fn, fp)
    positive = _class_metrics(tp, fp, fn)
    null_metric = lit(None).cast("double")
    accuracy = {
        "precision": null_metric,
        "recall": null_metric,
        "f1": try_divide(tp + tn, n),
    }
    macro = {metric: (negative[metric] + positive[metric]) / 2 for metric in positive}
    weighted = {
        metric: ratio_or_zero(
            negative[metric] * n_negative + positive[metric] * n_positive, n
        )
        for metric in positive
    }

    def build_row(name: str, metrics: dict[str, Column], support: Column) -> Column:
        values = [value.alias(metric) for metric, value in metrics.items()]
        return struct(lit(name).alias("line"), *values, support.alias("support"))

    report_rows = array(
        build_row(class_names.negative, negative, n_negative),
        build_row(class_names.positive, positive, n_positive),
        build_row("accuracy", accuracy, n),
        build_row("macro avg", macro, n),
        build_row("weighted avg", weighted, n),
    )
    return counts.select(*_group_keys(counts), inline(report_rows))


def metrics_table(counts: DataFrame) -> DataFrame:
    """Unpivot each group's four metrics into ``metric`` and ``value`` columns."""
    return binary_metrics(counts).unpivot(
        _group_keys(counts), list(METRIC_NAMES), "metric", "value"
    )


def _group_keys(counts: DataFrame) -> list[Column]:
    return [named(name) for name in counts.columns if name not in CONFUSION_CELLS]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
