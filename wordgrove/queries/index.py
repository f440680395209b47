"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wordgrove.queries import (
    evaluation,
    metrics,
    prediction,
    preparation,
    streams,
    training,
    trees,
    vocabulary,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    preparation,
    vocabulary,
    training,
    prediction,
    evaluation,
    metrics,
    trees,
    streams,
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public query functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
