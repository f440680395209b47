"""Detect and redact PII with gradient-boosted trees over candidate spans.

High-recall generators propose overlapping spans (``pii_candidates``). Email addresses, IPv4
addresses, card numbers and international phone numbers are validated by rules. The trees score all
other candidates on format and context features, and a threshold calibrated per kind selects them.
The trees are evaluated as a Spark SQL expression, so detection needs no Python UDF or shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import median_low

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    exists,
    exp,
    explode_outer,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wordgrove.functions.literals import literal_array
from wordgrove.functions.names import named
from wordgrove.llm import expressions as E
from wordgrove.llm.pii_candidates import KINDS, candidates, validate_candidate, features
from wordgrove.llm.spreading import bounded_sample
from wordgrove.llm.workspace import Workspace

# Number of grid steps between 0 and 1 in the threshold search.
STEPS = 100
DISABLED_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """Gradient-boosted trees and a probability threshold for each of ``KINDS``.

    Each tree lists its nodes in pre-order: a split has ``feature``, ``threshold`` and the index of
    its ``right`` child, and a leaf has its weighted ``value``. The default model selects nothing.
    """

    trees: tuple[list[dict], ...] = ()
    depth: int = 1
    thresholds: tuple[float, ...] = (DISABLED_THRESHOLD,) * len(KINDS)


def fit_span_model(
    annotated: DataFrame,
    max_candidates: int = 200_000,
    max_iter: int = 12,
    max_depth: int = 6,
    false_negative_cost: float = 2.0,
) -> SpanModel:
    """Train on ``text`` annotated with PII ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches an annotated span. At most ``max_candidates`` are
    sampled by hash. A quarter of the texts is held out to pick the lowest-cost threshold per kind,
    where a false negative costs ``false_negative_cost`` and a false positive costs 1. If the
    training set lacks either class, return the default model, leaving only rule-validated kinds.
    """
    candidate = col("candidate")
    candidates_df = annotated.select(
        xxhash64("text").alias("text_hash"),
        "spans",
        explode_outer(E.bind(E.text_or_empty("text"), candidates)).alias("candidate"),
    )
    candidate_span = struct(
        literal_array(KINDS, "string")[candidate.kind], candidate.start, candidate.end
    )
    is_positive = exists(
        "spans", lambda span: struct(span.kind, span.start, span.end) == candidate_span
    )
    examples = candidates_df.filter(
        candidate.isNotNull() & validate_candidate(candidate).isNull()
    ).select(
        xxhash64("text_hash", candidate.kind, candidate.start).alias("key"),
        (pmod("text_hash", lit(4)) == 0).alias("held_out"),
        candidate.kind.alias("kind"),
        coalesce(is_positive, lit(False)).cast("double").alias("label"),
        features(candidate).alias("features"),
    )
    with Workspace() as workspace:
        sample = bounded_sample(
            workspace.table(examples, "candidates"), "key", max_candidates
        )
        sample = workspace.table(sample, "sample").withColumn(
            "features", array_to_vector("features")
        )
        train_df = sample.filter("NOT held_out")
        if train_df.agg(F.min("label"), F.max("label")).first() != (0, 1):
            return SpanModel()
        classifier = GBTClassifier(
            maxIter=max_iter,
            maxDepth=max_depth,
            stepSize=0.4,
            minInstancesPerNode=5,
            seed=0,
        )
        gbt_model = classifier.setCheckpointInterval(-1).fit(train_df)
        score_bin = floor(vector_to_array("probability")[1] * STEPS).alias("step")
        predictions = gbt_model.transform(sample.filter("held_out"))
        bin_counts = predictions.groupBy("kind", "label", score_bin).count().collect()
    tree_dumps = re.split(r"  Tree .*\n", gbt_model.toDebugString)[1:]
    trees = (
        _nodes(iter(t.splitlines()), w)
        for t, w in zip(tree_dumps, gbt_model.treeWeights)
    )
    by_kind = (
        [row for row in bin_counts if row.kind == kind] for kind in range(len(KINDS))
    )
    return SpanModel(
        tuple(trees),
        max_depth,
        tuple(_select_threshold(rows, false_negative_cost) for rows in by_kind),
    )


def detect_pii(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Add or replace ``spans`` with each text's PII (``kind``, ``start``, ``end``, ``score``).

    Offsets are in code points, end-exclusive. Spans are sorted in ``KINDS`` order, then by start.
    Rule-validated spans score 1 and are always kept; others are dropped if nested in another span.
    Null or empty text has no spans. Rows, including duplicates, are processed independently, and
    empty input gives empty output.
    """
    kind_names = literal_array(KINDS, "string")
    spans = transform(
        E.bind(E.text_or_empty(text_col), lambda text: _select_spans(text, model)),
        lambda span: span.withField("kind", kind_names[span.kind]).dropFields("bytes"),
    )
    # Wrap the spans in a generator so Spark does not recompute them for each downstream use.
    spans_df = docs.select(
        E.nest_columns(docs), explode_outer(array(spans)).alias("spans")
    )
    return E.unnest_columns(spans_df, {"spans": col("spans")})


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are fully redacted. Null text stays null, and other columns are unchanged.
    """
    placeholders = literal_array([f"[{kind.upper()}]" for kind in KINDS], "string")

    def replace_spans(text: Column, spans: Column) -> Column:
        def append_placeholder(gap: Column, i: Column) -> Column:
            return concat_ws("", gap, get(placeholders, get(spans, i).kind))

        gaps = E.extract_gaps(text.cast("binary"), spans.bytes)
        return array_join(transform(gaps, append_placeholder), "")

    def redact_text(text: Column) -> Column:
        outermost = _drop_nested_spans(_select_spans(text, model), lambda _: lit(False))
        return E.bind(outermost, lambda spans: replace_spans(text, spans))

    is_not_null = named(text_col).isNotNull()
    return docs.withColumn(
        text_col, when(is_not_null, E.bind(E.text_or_empty(text_col), redact_text))
    )


def _select_spans(text: Column, model: SpanModel) -> Column:
    thresholds = literal_array(model.thresholds, "double")

    def score_candidate(candidate: Column) -> Column:
        def build_scored_span(is_valid: Column) -> Column:
            score = coalesce(
                is_valid.cast("double"),
                _predict_probability(features(candidate), model),
            )
            span = candidate.dropFields("value", "before", "after")
            return span.withField("score", score).withField("certain", is_valid)

        return E.bind(validate_candidate(candidate), build_scored_span)

    selected = F.filter(
        transform(candidates(text), score_candidate),
        lambda span: coalesce(span.certain, span.score >= thresholds[span.kind]),
    )
    spans = _drop_nested_spans(selected, lambda span: span.certain.isNotNull())
    return sort_array(transform(spans, lambda span: span.dropFields("certain")))


def _drop_nested_spans(spans: Column, always_keep) -> Column:
    """Sort by start and drop nested spans. For identical ranges, keep the highest score."""

    def add_sort_key(span: Column) -> Column:
        return struct(span.start, -span.end, -span.score, span.alias("found"))

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_end(running_max_end: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda s, i: (i == 0)
                | (s.end > get(running_max_end, i - 1))
                | always_keep(s),
            )

        return E.bind(E.prefix_scan(sorted_spans.end, greatest), filter_by_end)

    return E.bind(sort_array(transform(spans, add_sort_key)).found, drop_nested)


def _predict_probability(feature_values: Column, model: SpanModel) -> Column:
    trees = literal_array(
        model.trees,
        "array<struct<feature: int, threshold: double, right: int, value: double>>",
    )

    def compute_margin(x: Column) -> Column:
        def evaluate_tree(tree: Column) -> Column:
            def descend(index: Column, _: Column) -> Column:
                node = tree[index]
                child_index = when(
                    x[node.feature] <= node.threshold, index + 1
                ).otherwise(node.right)
                return when(node.feature.isNull(), index).otherwise(child_index)

            return tree[
                aggregate(array_repeat(lit(0), model.depth), lit(0), descend)
            ].value

        return aggregate(trees, lit(0.0), lambda acc, tree: acc + evaluate_tree(tree))

    return 1 / (1 + exp(-2 * E.bind(feature_values, compute_margin)))


def _nodes(lines: Iterator[str], weight: float, root_index: int = 0) -> list[dict]:
    """Parse the next subtree of an MLlib debug string into nodes indexed from ``root_index``."""
    line = next(lines)
    split = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
    if not split:
        return [{"value": weight * float(line.rpartition(" ")[2])}]
    left_nodes = _nodes(lines, weight, root_index + 1)
    next(lines)
    right_index = root_index + 1 + len(left_nodes)
    node = {
        "feature": int(split[1]),
        "threshold": float(split[2]),
        "right": right_index,
    }
    return [node, *left_nodes, *_nodes(lines, weight, right_index)]


def _select_threshold(bin_counts: list[Row], false_negative_cost: float) -> float:
    """Return the median of the lowest-cost thresholds for one kind's held-out candidates."""

    def compute_cost(cutoff: int) -> float:
        false_negatives = sum(
            row["count"] for row in bin_counts if row.label and row.step < cutoff
        )
        false_positives = sum(
            row["count"] for row in bin_counts if not row.label and row.step >= cutoff
        )
        return false_negative_cost * false_negatives + false_positives

    costs = {cutoff: compute_cost(cutoff) for cutoff in range(1, STEPS)}
    min_cost = min(costs.values())
    return median_low(cutoff for cutoff in costs if costs[cutoff] == min_cost) / STEPS
