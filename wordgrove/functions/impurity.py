"""Impurity measures for binary classification, computed from the positive-class fraction."""

from pyspark.sql import Column
from pyspark.sql.functions import log2, when


def gini(share: Column) -> Column:
    """Return the Gini impurity for the given positive-class fraction."""
    return 2 * share * (1 - share)


def entropy(share: Column) -> Column:
    """Return the binary entropy in bits, which is 0 for a pure group."""
    is_impure = (share > 0) & (share < 1)
    return when(
        is_impure, -share * log2(share) - (1 - share) * log2(1 - share)
    ).otherwise(0.0)


IMPURITIES = {"gini": gini, "entropy": entropy}
