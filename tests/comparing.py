"""Helpers for comparing results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run DuckDB SQL with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir, sql: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _columns(actual) == _columns(expected)
    assert_rows(actual, expected)


def assert_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"


def sorted_rows(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of tuples to a sorted list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(value):
    return value is None, round(value, 6) if isinstance(value, float) else value


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
