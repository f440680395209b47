"""Fixed-memory sketches for estimating corpus size before computing exact counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wordgrove.errors import InvalidSettingError
from wordgrove.functions.names import named
from wordgrove.functions.text import tokens
from wordgrove.operators.cleaning import RATINGS_LAYOUT, Layout
from wordgrove.sources.scratch import materialize

# Pre-merge per-partition sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256
# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch of size m has an error of at most 3.5 / m times the total item count.
_SKETCH_ERROR = 3.5
_MIN_SUPPORTED_SHARE = 2e-5


def estimate_frequent_terms(
    df: DataFrame, text_col: str, min_share: float = 0.001
) -> DataFrame:
    """Find terms that make up at least ``min_share`` of ``n_tokens``, each with a ``tf_estimate``.

    The estimation error is below ``min_share / 4`` and the cutoff is ``0.75 * min_share``, so
    there are no false negatives and no term below ``min_share / 2`` is returned. Only sketches
    are shuffled, regardless of term cardinality.
    """
    if not _MIN_SUPPORTED_SHARE <= min_share <= 1:
        raise InvalidSettingError(f"min_share must be from {_MIN_SUPPORTED_SHARE} to 1")
    sketch_size = math.ceil(_SKETCH_ERROR / (min_share / 4))
    occurrences = df.withColumn("group", _merge_group()).select(
        "group", explode(tokens(named(text_col))).alias("term")
    )
    top_k = call_function(
        "approx_top_k", col("term"), lit(sketch_size), lit(sketch_size)
    )
    partial_aggs = materialize(
        occurrences.groupBy("group").agg(
            top_k.alias("top"), count("*").alias("n_tokens")
        ),
        "term-sketches",
    )
    return (
        partial_aggs.select(inline("top"))
        .groupBy(col("item").alias("term"))
        .agg(F.sum("count").alias("tf_estimate"))
        .withColumn("n_tokens", partial_aggs.agg(F.sum("n_tokens")).scalar())
        .filter(col("tf_estimate") >= 0.75 * min_share * col("n_tokens"))
    )


def estimate_corpus_size(
    clean_df: DataFrame, layout: Layout = RATINGS_LAYOUT
) -> DataFrame:
    """Count rows and tokens and estimate distinct texts and terms, per class and overall."""
    text = named(layout.text)
    # Texts are hashed first because the sketch would skip an empty string.
    occurrences = clean_df.select(
        _merge_group().alias("group"),
        named(layout.label).alias("label"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    ).select("*", posexplode_outer(tokens(col("text"))).alias("position", "term"))
    is_row_start = coalesce("position", lit(0)) == 0
    partial_aggs = occurrences.groupBy("group", "label").agg(
        count_if(is_row_start).alias("n_rows"),
        count("term").alias("n_tokens"),
        hll_sketch_agg(when(is_row_start, col("text_hash")), _HLL_LG_CONFIG_K).alias(
            "texts"
        ),
        hll_sketch_agg("term", _HLL_LG_CONFIG_K).alias("terms"),
    )

    def summarize(scope: str, *labels: int) -> Column:
        def mask_by_label(col_name: str) -> Column:
            return when(col("label").isin(*labels), col(col_name))

        return struct(
            lit(scope).alias("scope"),
            coalesce(F.sum(mask_by_label("n_rows")), lit(0)).alias("n_rows"),
            coalesce(F.sum(mask_by_label("n_tokens")), lit(0)).alias("n_tokens"),
            hll_sketch_estimate(hll_union_agg(mask_by_label("texts"))).alias(
                "distinct_texts"
            ),
            hll_sketch_estimate(hll_union_agg(mask_by_label("terms"))).alias(
                "distinct_terms"
            ),
        )

    scopes = array(
        summarize("negative", 0), summarize("positive", 1), summarize("all", 0, 1)
    )
    return partial_aggs.agg(scopes.alias("scopes")).select(inline("scopes"))


def _merge_group() -> Column:
    return spark_partition_id() % _MERGE_GROUPS
