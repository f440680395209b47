"""Tests that queries match their DuckDB SQL and pure Python reference implementations."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, assert_rows
from tests.row_by_row import RowByRow
from wordgrove.errors import EmptyVocabularyError
from wordgrove.queries import metrics, metrics_sql, training
from wordgrove.queries.index import MODULES, discover_queries

QUERIES_REQUIRING_VOCABULARY = {
    "prepare_corpus",
    "vocabulary_without_stop_words",
    "document_vocabulary",
    "feature_model_round_trip",
}


def iter_queries_with_sql():
    for module in MODULES:
        if module is not training:
            sql_module = importlib.import_module(f"{module.__name__}_sql")
            for name, query in discover_queries(module).items():
                if hasattr(sql_module, name.upper()):
                    yield name, (query, getattr(sql_module, name.upper()))


QUERIES_WITH_SQL = dict(iter_queries_with_sql())


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward, empty):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    folders = {"sample": str(data_dir / "sf0.01"), "awkward": awkward, "empty": empty}

    def compare(name, dataset):
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, folders[dataset]), folders[dataset], sql)

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_reference(comparisons, name, tables):
    if tables == "empty" and name in QUERIES_REQUIRING_VOCABULARY:
        with pytest.raises(EmptyVocabularyError, match="min_df"):
            comparisons[name, tables].result()
    else:
        comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", [name for name in vars(RowByRow) if not name.startswith("_")]
)
def test_query_matches_python_reference(spark, awkward, name):
    expected = list(getattr(RowByRow(awkward), name)())
    assert expected
    assert_rows(discover_queries(*MODULES)[name](spark, awkward), expected)


def test_ranking_quality_is_null_for_empty_input(spark, empty):
    result_df = discover_queries(*MODULES)["ranking_quality"](spark, empty)
    assert_rows(result_df, [(kind, 0, 0, None, None) for kind in ("rf", "gbt")])


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.withColumn("f1", df.f1 * 1.000001),
        lambda df: df.withColumn("n", df.n.cast("int")),
        lambda df: df.filter("run_id < 6"),
        lambda df: df.fillna(0),
    ],
    ids=["value", "type", "row", "null"],
)
def test_sql_comparison_detects_mismatches(spark, awkward, spoil):
    corrupted_df = spoil(metrics.binary_metrics(spark, awkward))
    with pytest.raises(AssertionError):
        assert_matches_sql(corrupted_df, awkward, metrics_sql.BINARY_METRICS)
