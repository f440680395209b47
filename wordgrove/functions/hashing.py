"""Randomness that depends only on a seed and a key.

``rand`` and ``DataFrame.sample`` depend on how rows are partitioned and ordered, so a task that
is run again after an executor is lost may draw differently. These draws never change.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    cos,
    floor,
    get,
    greatest,
    lit,
    log,
    md5,
    shiftrightunsigned,
    sqrt,
    substring,
    when,
    xxhash64,
)

from wordgrove.functions.literals import literal_array

_MAX_LOOKUP_POISSON_MEAN = 7
_POISSON_QUANTILES = 256


def key_hash(key: Column, seed: int) -> Column:
    """The first 32 bits of ``md5('<seed>:<key>')``, which any other tool can recompute."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(*keys: Column) -> Column:
    """A number that is uniform over the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def poisson(mean: Column, *keys: Column) -> Column:
    """A Poisson draw for a whole-number mean: how often a bootstrap picks ``mean`` equal rows.

    Small means pick from a table of quantiles. Larger ones use the normal approximation with a
    correction for skew (Cornish and Fisher, 1938).
    """
    first = uniform(*keys)
    second = uniform(*keys, lit(1))
    place = mean * _POISSON_QUANTILES + floor(first * _POISSON_QUANTILES)
    tabled = get(literal_array(_poisson_quantiles(), "bigint"), place.try_cast("int"))
    normal = sqrt(-2 * log(first)) * cos(2 * math.pi * second)
    # mean + sqrt(mean) * z + (z * z - 1) / 6 to the nearest whole number, with z written once.
    skewed = floor(F.pow(normal + 3 * sqrt(mean), 2) / 6 - mean / 2 + 1 / 3)
    return when(mean <= _MAX_LOOKUP_POISSON_MEAN, tabled).otherwise(
        greatest(skewed, lit(0))
    )


def in_random_subset(item: Column, population: int, size: int, *keys: Column) -> Column:
    """Whether ``item`` is among exactly ``size`` of ``range(population)``, chosen by the keys.

    The keys pick a permutation ``item * stride + offset``, so no subset has to be stored.
    """
    coprime = [
        step for step in range(1, population + 1) if math.gcd(step, population) == 1
    ]
    strides = coprime[:: math.ceil(len(coprime) / 256)]
    drawn = xxhash64(*keys)
    choice = (shiftrightunsigned(drawn, 40) % len(strides)).cast("int")
    stride = get(literal_array(strides, "bigint"), choice)
    offset = drawn.bitwiseAND(2**40 - 1)
    return (item * stride + offset) % population < size


def _poisson_quantiles() -> Iterator[int]:
    for mean in range(_MAX_LOOKUP_POISSON_MEAN + 1):
        at_most = list(
            accumulate(mean**k / math.factorial(k) / math.exp(mean) for k in range(40))
        )
        for step in range(_POISSON_QUANTILES):
            yield bisect_left(at_most, (step + 0.5) / _POISSON_QUANTILES)
