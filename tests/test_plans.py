"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.comparing import assert_rows
from wordgrove.operators import routing, uploads
from wordgrove.operators.scoring import Scorer
from wordgrove.plans.answer_table import split_off_last_day
from wordgrove.queries import evaluation, metrics, prediction, preparation, vocabulary
from wordgrove.sources.small_tables import create_literal_table
from wordgrove.sources.tables import read_table


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hash|range|RoundRobin)", plan))


@pytest.mark.parametrize(
    "query, shuffles, python_steps",
    [
        (preparation.clean_ratings, 0, 0),
        (preparation.split_holdout, 0, 0),
        (vocabulary.remove_stop_words, 0, 0),
        (vocabulary.count_vectors, 0, 0),
        (metrics.classification_report, 1, 0),
        (prediction.score_ratings, 0, 1),
        (prediction.predict_forest, 1, 1),
        (prediction.predict_with_model_in_force, 1, 1),
        (prediction.explain_predictions, 2, 1),
        (evaluation.compare_forest_and_boosted, 1, 1),
        (evaluation.most_misclassified_titles, 2, 1),
        (evaluation.threshold_sweep, 2, 1),
        (evaluation.forest_size_curve, 2, 1),
        (evaluation.rank_saved_models, 2, 1),
    ],
)
def test_shuffle_and_python_eval_counts(
    spark, awkward, set_conf, query, shuffles, python_steps
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(query(spark, awkward))
    assert count_shuffles(plan) == shuffles
    assert plan.count("ArrowEvalPython") == python_steps
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


def test_predicate_pushdown_and_column_pruning(spark, awkward):
    assert "EqualTo(model_kind,rf)" in plan_of(
        prediction.predict_forest(spark, awkward)
    )
    scoring_plan = plan_of(prediction.score_ratings(spark, awkward))
    assert "ReadSchema: struct<row_id:bigint,book_title:string>" in scoring_plan


def test_request_log_date_filters_are_pushed_down(spark, awkward):
    history_plan, last_day_plan = map(
        plan_of, split_off_last_day(read_table(spark, awkward, "title_requests"))
    )
    assert (
        "LessThan(requested_at" in history_plan
        and "GreaterThanOrEqual(requested_at" in last_day_plan
    )


def test_most_misclassified_titles_applies_group_limit_before_shuffle(spark, awkward):
    plan = plan_of(evaluation.most_misclassified_titles(spark, awkward))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_large_upload_is_parsed_across_partitions(spark, monkeypatch, set_conf):
    monkeypatch.setattr(uploads, "RECORDS_PER_CHUNK", 7)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [f"{i},x" for i in range(500)]
    upload_df = create_literal_table(
        spark, "file_id int, csv_text string", [(1, "\n".join(["a,b", *lines]))]
    )
    records = (
        uploads.split_records(upload_df)
        .select("record", spark_partition_id())
        .collect()
    )
    assert sorted(record for record, _ in records) == sorted(lines)
    assert len({partition_id for _, partition_id in records}) == 8


@pytest.mark.parametrize("popular", ["Night Garden", None])
def test_join_based_scoring_avoids_hot_key_skew(
    spark, catalog, monkeypatch, set_conf, popular
):
    skewed_title = when(col("id") % 10 > 0, popular).otherwise(col("id").cast("string"))
    df = spark.range(20_000, numPartitions=8).withColumn("title", skewed_title)
    expected_df = Scorer(catalog.history[:1], catalog.described_nodes()).score_each(
        df, "title"
    )

    monkeypatch.setattr(routing, "MAX_BROADCAST_NODES", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    scored_df = Scorer(catalog.history[:1], catalog.described_nodes()).score_each(
        df, "title"
    )
    assert_rows(scored_df, expected_df)
    assert max(scored_df.rdd.glom().map(len).collect()) <= 20_000 / 8
