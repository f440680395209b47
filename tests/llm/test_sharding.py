"""Test that shards are balanced, have contiguous slots and do not depend on input partitioning."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    rpad,
    spark_partition_id,
    when,
)

from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
)
from wordgrove.llm import queries, queries_sql, sharding


def row_size(row):
    return len((row.text or "").encode()) + 8


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents where a third share one text and the rest are duplicate pairs of varied length."""
    pair_id = (col("id") / 3).cast("int")
    text = when(col("id") % 3 == 0, "hot " * 10).otherwise(
        rpad(pair_id, pair_id % 90 + 6, "x")
    )
    return spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))


@pytest.mark.parametrize("probes", [4096, 64])
def test_hot_key_is_split_and_shard_sizes_are_within_tolerance(
    skewed, monkeypatch, probes
):
    monkeypatch.setattr(sharding, "PROBES_PER_ROUND", probes)
    rows = sharding.shard_documents(skewed, 12, tolerance=0.002).collect()
    sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        sizes[row.shard] += row_size(row)
        shards_by_text[row.text].add(row.shard)
    assert len(rows) == 30_000 and sorted(sizes) == list(range(12))
    assert all(
        size == pytest.approx(sizes.total() / 12, rel=0.002) for size in sizes.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 10
    ]
    assert_contiguous_slots(rows)


def test_shuffles_once_and_spreads_a_shard_across_tasks(skewed, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    sharded_df = sharding.shard_documents(skewed, 1)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    partition_counts = (
        sharded_df.groupBy(spark_partition_id()).agg(count_distinct("slot")).collect()
    )
    assert len(partition_counts) > 5 and max(n for _, n in partition_counts) < 10_000


def test_shards_and_slots_follow_key_order_regardless_of_partitioning(spark, tmp_path):
    df = (
        spark.range(-500, 500)
        .select(col("id") ** 3 * 1e10)
        .toDF("value")
        .repartition(5)
    )
    sharded_df = sharding.shard_rows(df, 4, col("value"), lit(1), tolerance=0)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("value").collect()
    )
    assert [(row.shard, row.slot) for row in written_rows] == [
        divmod(i, 250) for i in range(1000)
    ]


def test_assigns_a_slot_to_every_edge_case_row(spark):
    docs = documents(spark, edge_case_rows(), clashing=True).withColumn(
        "shard", lit("old")
    )
    rows = sharding.shard_documents(docs, 24).collect()
    assert_rows([row[:2] for row in rows], edge_case_rows())
    assert {row.shard for row in rows} <= set(range(24))
    assert_contiguous_slots(rows)
    assert_conflicting_columns_preserved(rows)
    assert sharding.shard_documents(documents(spark, []), 24).collect() == []


def test_query_matches_reference_sql_and_balances_shards(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    result_df = queries.balanced_shards(spark, folder)
    assert_matches_sql(
        result_df.select("doc_id", "size"), folder, queries_sql.STORED_SIZES
    )
    rows = result_df.collect()
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(24)]
    assert max(abs(size - sum(sizes) / 24) for size in sizes) <= max(
        row.size for row in rows
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert_contiguous_slots(rows)
