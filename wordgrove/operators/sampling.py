"""Sampling, train/test splits, cross-validation folds and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from wordgrove.errors import InvalidSettingError
from wordgrove.functions.hashing import key_hash
from wordgrove.functions.names import named
from wordgrove.settings import SEED, TEST_FRACTION

_BUCKETS = 10_000


def is_sampled(
    key_col: str, fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return a hash-based sampling predicate. Rows with the same key get the same result."""
    if not 0 <= fraction <= 1:
        raise InvalidSettingError(f"fraction must be from 0 to 1, got {fraction!r}")
    in_sample = key_hash(named(key_col), seed) % _BUCKETS < round(fraction * _BUCKETS)
    return named(key_col).isNotNull() & in_sample


def sample(
    df: DataFrame,
    key_col: str | None = None,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample each row with probability ``fraction``.

    With ``key_col``, the sample is reproducible on any cluster. Without it, the sample is only
    reproducible for the same files and partitioning.
    """
    if key_col is None:
        return df.sample(fraction=float(fraction), seed=seed)
    return df.filter(is_sampled(key_col, fraction, seed))


def split(
    df: DataFrame, key_col: str, fraction: float = TEST_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets; every row is in exactly one of them."""
    is_test = is_sampled(key_col, fraction, seed)
    return df.filter(~is_test), df.filter(is_test)


def side(key_col: str, fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Label each row ``'train'`` or ``'test'``, consistent with :func:`split`."""
    return when(is_sampled(key_col, fraction, seed), "test").otherwise("train")


def fold(key_col: str, n_folds: int, seed: int = SEED) -> Column:
    """Assign each row a zero-based cross-validation fold. Null keys go to fold 0."""
    return coalesce(key_hash(named(key_col), seed) % n_folds, lit(0)).cast("int")


def first_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with a one-based row number in ``place``.

    Each task keeps only its top rows, which avoids a global sort, and the unpartitioned window
    processes at most ``limit`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")
