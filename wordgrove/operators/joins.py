"""Skew-aware join of rows to results that were computed once per key."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from wordgrove.sources.scratch import materialize
from wordgrove.sources.small_tables import collect_small_table

# After isolating this many hot keys, no remaining key accounts for more than 0.1% of the rows.
POPULAR_KEYS = 1_000
MAX_POPULAR_BYTES = 64 * 2**20


def join_results(df: DataFrame, results: DataFrame, join_keys: list[str]) -> DataFrame:
    """Left-join ``df`` to ``results``, which has one row per join key and may be of any size.

    Results for the hottest keys are broadcast, up to ``MAX_POPULAR_BYTES``, to avoid shuffling
    their rows. Only the remaining rows are shuffled.
    """
    results = materialize(results, "results")
    key_hash = xxhash64(*join_keys)
    key_counts = df.groupBy(key_hash.alias("hash")).count()
    top_keys = collect_small_table(
        key_counts.orderBy(desc("count")).limit(POPULAR_KEYS), POPULAR_KEYS, "keys"
    )
    hot_hashes = top_keys["hash"].to_pylist()
    row_bytes = octet_length(to_json(struct("*")))
    bytes_by_hash = dict(
        results.filter(key_hash.isin(hot_hashes))
        .groupBy(key_hash)
        .agg(F.sum(row_bytes))
        .collect()
    )
    n_broadcast = bisect_right(
        [*accumulate(bytes_by_hash.get(h, 0) for h in hot_hashes)], MAX_POPULAR_BYTES
    )
    is_hot_key = key_hash.isin(hot_hashes[:n_broadcast])

    hot_df = df.filter(is_hot_key).join(
        broadcast(results.filter(is_hot_key)), join_keys, "left"
    )
    return hot_df.unionByName(df.filter(~is_hot_key).join(results, join_keys, "left"))
