"""Validate the raw string fields of training forms and parse them into model settings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from wordgrove.functions.impurity import IMPURITIES
from wordgrove.functions.numbers import to_number, to_whole_number
from wordgrove.functions.text import lower_case
from wordgrove.settings import (
    BOOSTED,
    FOREST,
    KINDS,
    MAX_DEPTH,
    MAX_TREES,
    BoostingSettings,
    ForestSettings,
    ModelSettings,
)
from wordgrove.sources.small_tables import collect_small_table


class TrainingRequest(NamedTuple):
    """A validated training form. ``submitted_at`` is in microseconds since the epoch."""

    submitted_at: int
    form_id: int
    settings: ModelSettings


def validate_forms(forms: DataFrame) -> DataFrame:
    """Deduplicate and parse forms, recording the first invalid field in ``problem``.

    Invalid values are set to null and the remaining values are preserved. Fields that do not
    apply to the form's model kind are ignored.
    """
    is_forest = col("model_kind") == FOREST
    is_boosted = col("model_kind") == BOOSTED
    n_trees = when(is_forest, col("num_trees")).when(is_boosted, col("max_iter"))
    impurity = lower_case(col("impurity"))
    step_size = to_number(col("step_size"))
    parsed_df = forms.dropDuplicates(["form_id"]).select(
        "form_id",
        "submitted_at",
        "model_kind",
        _parse_int_in_range(n_trees, 1, MAX_TREES).alias("n_trees"),
        _parse_int_in_range(col("max_depth"), 0, MAX_DEPTH).alias("max_depth"),
        when(is_forest & impurity.isin(list(IMPURITIES)), impurity).alias("impurity"),
        when(is_boosted & (step_size > 0) & (step_size <= 1), step_size).alias(
            "step_size"
        ),
    )
    return parsed_df.withColumn(
        "problem",
        when(~is_forest & ~is_boosted, "model_kind")
        .when(col("n_trees").isNull(), "n_trees")
        .when(col("max_depth").isNull(), "max_depth")
        .when(is_forest & col("impurity").isNull(), "impurity")
        .when(is_boosted & col("step_size").isNull(), "step_size"),
    )


def rejected_forms(validated: DataFrame) -> DataFrame:
    """Return the forms that failed validation, with their ``problem``."""
    invalid_df = validated.filter(col("problem").isNotNull())
    return invalid_df.select("form_id", "submitted_at", "model_kind", "problem")


def latest_orders(validated: DataFrame) -> list[TrainingRequest]:
    """Return the latest valid training request per model kind, as it supersedes earlier ones."""
    form = struct(
        unix_micros("submitted_at").alias("submitted_at"),
        "form_id",
        "n_trees",
        "max_depth",
        "impurity",
        "step_size",
    )
    valid_df = validated.filter(col("problem").isNull())
    latest_df = valid_df.groupBy("model_kind").agg(F.max(form).alias("form"))
    requests = []
    for row in collect_small_table(
        latest_df.select("model_kind", "form.*"), len(KINDS), "kinds"
    ).to_pylist():
        if row["model_kind"] == FOREST:
            settings = ForestSettings(row["n_trees"], row["max_depth"], row["impurity"])
        else:
            settings = BoostingSettings(
                row["n_trees"], row["max_depth"], row["step_size"]
            )
        requests.append(TrainingRequest(row["submitted_at"], row["form_id"], settings))
    return sorted(requests, key=lambda request: request.form_id)


def _parse_int_in_range(text: Column, min_value: int, max_value: int) -> Column:
    number = to_whole_number(text)
    return when(number.between(min_value, max_value), number.try_cast("int"))
