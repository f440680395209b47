"""Move small tables between Spark and the driver, enforcing a row limit on collection."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordgrove.errors import SizeLimitExceededError


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return ``None`` if it exceeds ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= max_rows else None


def collect_small_table(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame, raising an error with ``description`` if it exceeds ``max_rows``."""
    arrow_table = collect_if_small(df, max_rows)
    if arrow_table is None:
        raise SizeLimitExceededError(f"more than {max_rows:,} {description}")
    return arrow_table


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast join hint if there are at most ``max_rows`` rows. Assumes narrow rows."""
    return broadcast(df) if df.count() <= max_rows else df


def create_literal_table(
    spark: SparkSession, schema: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so the query planner knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
