"""Unit tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import avg, col, explode, lit, variance

from wordgrove.functions import hashing, numbers, scores, text
from wordgrove.sources.small_tables import create_literal_table


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, value_type, expected):
        df = create_literal_table(
            spark, f"value {value_type}", [(value,) for value in expected]
        )
        assert dict(df.select("value", column_fn(col("value"))).collect()) == expected

    return assert_outputs


def test_tokens(check):
    expected = {
        "The Owl's Atlas: Vol. 2": ["the", "owl", "s", "atlas", "vol", "2"],
        "snake_case -- x": ["snake_case", "x"],
        "Café Über TITLE": ["caf", "ber", "title"],
        "日本語": [],
        "": [],
        None: None,
    }
    check(text.tokens, "string", expected)
    check(lambda value: text.tokens(value, r"[^\w]"), "string", expected)
    check(text.tokens, "int", {1984: ["1984"]})
    check(
        lambda value: text.tokens(value, r"\s"),
        "string",
        {" Café  Über": ["café", "über"]},
    )


def test_number_parsing_accepts_only_ascii_decimals(check):
    valid = {
        "7": 7,
        " 1.0": 1,
        "+1": 1,
        "01": 1,
        ".5": 0.5,
        "1.": 1,
        "1e0 ": 1,
        "1e999": math.inf,
    }
    invalid = [
        "yes",
        "True",
        "7,5",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "",
        " ",
        "1\n",
        "\t1",
        "١",
        None,
    ]
    check(numbers.to_number, "string", valid | dict.fromkeys(invalid))
    integer_cases = {" +08 ": 8, "-3": -3, "5.0": None, "1e2": None, str(2**63): None}
    check(numbers.to_whole_number, "string", integer_cases)
    check(
        numbers.to_label, "string", {"1": 1, "-0": 0, "1e0": 1, "2": None, "0.5": None}
    )


def test_format_decimal_uses_fixed_precision(check):
    expected = {
        0.0078125: "0.007813",
        -0.0078125: "-0.007813",
        -1e-9: "0.000000",
        1e7: "10000000.000000",
    }
    check(lambda value: numbers.format_decimal(value, 6), "double", expected)


def test_class_names(check):
    check(
        scores.class_name,
        "double",
        {0.0: "Shouldn't Read", 1.0: "Should Read", None: None},
    )
    check(scores.predicted_class, "double", {0.5: 0, 0.5000001: 1, None: None})


def test_logistic_loss_does_not_overflow(check):
    check(
        scores.logistic_loss, "double", {0.0: math.log(2), -1000.0: 2000.0, 1000.0: 0.0}
    )


@pytest.mark.parametrize("mean", [0, 1, 5, 7, 8, 32, 33, 10**10])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    n = 40_000
    samples_df = spark.range(n).select(hashing.poisson(lit(mean), col("id")).alias("x"))
    sample_mean, sample_variance = samples_df.agg(avg("x"), variance("x")).first()
    assert sample_mean == pytest.approx(mean, abs=5 * math.sqrt(mean / n))
    assert sample_variance == pytest.approx(mean, rel=0.05)


@pytest.mark.parametrize("population, size", [(1, 1), (2, 2), (12, 4), (31, 6)])
def test_random_subsets_have_exact_size_and_sample_items_uniformly(
    spark, population, size
):
    n = 5_000
    items_df = spark.range(n).withColumn("item", explode(lit(list(range(population)))))
    sampled_df = items_df.filter(
        hashing.in_random_subset(col("item"), population, size, col("id"))
    )
    assert {row["count"] for row in sampled_df.groupBy("id").count().collect()} == {
        size
    }
    item_counts = [row["count"] for row in sampled_df.groupBy("item").count().collect()]
    assert item_counts == pytest.approx([n * size / population] * population, rel=0.15)
