"""Safely reference columns whose names come from a file header."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
