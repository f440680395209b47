"""Embed small collections as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays, try_element_at


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string and parsed once at plan time."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def look_up(key: Column, mapping: Mapping[int, object], value_type: str) -> Column:
    """Look up an integer key in ``mapping``, returning null if it is missing."""
    map_col = map_from_arrays(
        literal_array(mapping.keys(), "bigint"),
        literal_array(mapping.values(), value_type),
    )
    return try_element_at(map_col, key.cast("bigint"))
