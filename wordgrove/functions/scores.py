"""Convert raw ensemble scores to probabilities, predicted classes and class names."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, when


class ClassNames(NamedTuple):
    """Display names for classes 0 and 1 in predictions and reports."""

    negative: str
    positive: str


READING_ADVICE = ClassNames(negative="Shouldn't Read", positive="Should Read")


def boosted_probability(margin: Column) -> Column:
    """Convert a margin (the weighted sum of boosted tree outputs) to the probability of class 1."""
    return 1 / (1 + exp(-2 * margin))


def logistic_loss(signed_margin: Column) -> Column:
    """Compute ``ln(1 + exp(-2m))`` without overflowing for large negative margins."""
    exponent = -2 * signed_margin
    return greatest(exponent, lit(0.0)) + log1p(exp(-F.abs(exponent)))


def predicted_class(probability: Column, threshold: Column | float = 0.5) -> Column:
    """Return 1 if the probability exceeds the threshold and 0 otherwise, preserving nulls."""
    return (probability > threshold).cast("int")


def class_name(prediction: Column, names: ClassNames = READING_ADVICE) -> Column:
    """Map 0 to the negative class name and other values to the positive one, preserving nulls."""
    return when(prediction == 0, names.negative).when(prediction != 0, names.positive)
