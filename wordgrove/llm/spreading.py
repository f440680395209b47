"""Skew-resistant joins, row numbering and sampling."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

# Any key outside the top 20,000 accounts for less than 1/20,000 of the rows.
MAX_HOT_KEYS = 20_000
# Hot keys are detected from a sample, which affects partitioning but never the join result.
SKEW_SAMPLE_FRACTION = 0.02
MIN_SAMPLE_OCCURRENCES = 3


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    salt_cols: list[str],
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table with few rows per key.

    Rows with a hot key are salted by a hash of ``salt_cols``, with more salt values for more
    frequent keys. Matching lookup rows are replicated for each salt value. ``df`` is scanned twice.
    """
    key_hash = f"xxhash64({', '.join(join_keys)})"
    sample_counts = (
        df.sample(SKEW_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{key_hash} AS key")
        .rollup("key")
        .count()
    )
    frequent_keys = sample_counts.filter(
        col("count") >= MIN_SAMPLE_OCCURRENCES
    ).orderBy(desc("count"))
    key_counts = dict(frequent_keys.limit(MAX_HOT_KEYS + 1).collect())
    rows_per_salt = key_counts.pop(None, 0) / (2 * get_shuffle_partitions(df))
    keys_by_n_salts = defaultdict(list)
    for value, n in key_counts.items():
        if n > rows_per_salt:
            keys_by_n_salts[2 ** math.ceil(math.log2(n / rows_per_salt))].append(
                f"{value}L"
            )
    if not keys_by_n_salts:
        return df.join(lookup, join_keys, how)
    # Inline the hot keys as IN lists in one expression to avoid an extra join or broadcast.
    cases = (
        f"WHEN {key_hash} IN ({', '.join(values)}) THEN {n}"
        for n, values in keys_by_n_salts.items()
    )
    n_salts = expr(f"CASE {' '.join(cases)} ELSE 1 END")
    salted = df.withColumn("salt", pmod(xxhash64(*salt_cols), n_salts).cast("int"))
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


def salted_row_number(df: DataFrame, group_col: str, hash_col: str) -> DataFrame:
    """Add ``rank``, a zero-based row number per group, without sending a whole group to one task.

    ``hash_col`` assigns each group's rows to salt buckets and orders the rows within each bucket.
    ``df`` is scanned twice.
    """
    salted = df.withColumn("share", pmod(hash_col, lit(get_shuffle_partitions(df))))
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("share"))
    sizes = salted.groupBy(group_col, "share").count()
    offsets = sizes.select(
        group_col, "share", (running_total - col("count")).alias("rank")
    )
    row_index = (
        row_number().over(Window.partitionBy(group_col, "share").orderBy(hash_col)) - 1
    )
    ranked = salted.join(offsets, [group_col, "share"]).withColumn(
        "rank", col("rank") + row_index
    )
    return ranked.drop("share")


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``key_col``, deterministically across clusters."""
    key_hash = pmod(xxhash64(key_col), lit(2**52))
    # Pre-filter so the final top-k does not collect max_rows rows from every partition.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < fraction * 2**52)
        .orderBy(key_hash, key_col)
        .limit(max_rows)
    )
