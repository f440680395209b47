"""Replace a job's outputs atomically.

Overwriting in place deletes the old output before the new one exists, so a failure in between
leaves nothing to read. Instead, each run writes to its own folder and then adds a small numbered
commit file that points to it::

    <location>/data/<random name>/...      output of one run
    <location>/commits/0000000007.json     the highest number is the current version

A failed run is never committed, and earlier runs are retained for readers that are still
using them. Each location supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wordgrove.parallel import run_concurrently
from wordgrove.sources import filesystem

Commit = dict[str, Any]


def latest_commit(
    spark: SparkSession, location: str, known: Commit | None = None
) -> Commit | None:
    """Return the latest commit, or ``None`` if there are no commits.

    Commit numbers are contiguous, so an exponential search from ``known`` (or from the start)
    avoids listing the ever-growing commit log.
    """

    def is_missing(number: int) -> bool:
        return not filesystem.exists(spark, _commit_path(location, number))

    start = known["number"] + 1 if known else 0
    bound = 0
    while not is_missing(start + bound):
        bound = 2 * bound + 1
    if not bound:
        return known
    latest = (
        start
        + bisect_left(range(start, start + bound), True, bound // 2, key=is_missing)
        - 1
    )
    return json.loads(filesystem.read_text(spark, _commit_path(location, latest)))


def add_commit(
    spark: SparkSession, location: str, after: Commit | None, **content: Any
) -> Commit:
    """Append a commit to the log. Fails if another job has committed since ``after``."""
    commit = {"number": after["number"] + 1 if after else 0, **content}
    path = _commit_path(location, commit["number"])
    filesystem.create_text_atomically(
        spark, path, json.dumps(commit), f"{path}.{uuid.uuid4().hex}.draft"
    )
    return commit


def new_run_folder_name() -> str:
    """Generate a unique folder name for a run, relative to the location."""
    return f"data/{uuid.uuid4().hex}"


@contextmanager
def new_release(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new output folder and commit it if the block exits without an error."""
    previous_commit = latest_commit(spark, location)
    folder = new_run_folder_name()
    yield f"{location}/{folder}"
    add_commit(spark, location, previous_commit, folder=folder)


def current_release(spark: SparkSession, location: str) -> str:
    """Return the latest committed folder.

    A location without commits is assumed to be written by other tools and is returned as is.
    """
    commit = latest_commit(spark, location)
    return f"{location}/{commit['folder']}" if commit else str(location)


def publish_tables(
    location: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Replace the location's contents with these Parquet tables and read them back."""
    with new_release(_get_spark_session(tables), location) as folder:
        return write_tables(folder, tables)


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a Parquet table from a location's current release."""
    return spark.read.parquet(f"{current_release(spark, location)}/{name}")


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the tables concurrently as Parquet to ``<folder>/<name>`` and read them back."""
    spark = _get_spark_session(tables)
    run_concurrently(
        spark,
        [partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()],
    )
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }


def _commit_path(location: str, number: int) -> str:
    return f"{location}/commits/{number:010d}.json"


def _get_spark_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession
