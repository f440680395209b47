"""Merge-on-read Parquet tables that apply each batch of changes exactly once.

Each batch is written to its own folder and published by a single commit (see
:mod:`wordgrove.sources.releases`). Readers union the batches and combine rows with the same
key. Merge cost therefore scales with batch size rather than table size, and a failure at
any point leaves the previous version readable.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgrove.sources.releases import (
    add_commit,
    latest_commit,
    new_run_folder_name,
    write_tables,
)
from wordgrove.sources.small_tables import create_literal_table

Tables = Mapping[str, DataFrame]

# Compact this many folders of the same generation into one to keep reads fast.
FOLD_AFTER = 16


class _Folder(TypedDict):
    path: str
    tables: list[str]
    generation: int


class MergedTables:
    """A group of tables that are updated together atomically.

    ``fold`` reduces the union of any batches to their merged state, for example by
    summing counts per key. It must preserve the schemas and accept its own output as a batch.
    Without it the tables are append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schemas: Mapping[str, str],
        fold: Callable[[Tables], Tables] = dict,
    ) -> None:
        self._spark = spark
        self.location = location
        self._schemas = schemas
        self._fold = fold
        self._commit = latest_commit(spark, location)

    def read(self) -> Tables:
        """Return a snapshot of the tables at the latest commit, unaffected by later merges."""
        self._commit = latest_commit(self._spark, self.location, self._commit)
        return self._read(self._folders())

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether this batch, or a later one from the same source, has been merged."""
        return self._applied().get(source, -1) >= batch_id

    def merge(
        self, changes: Tables, source: str | None = None, batch_id: int = 0
    ) -> None:
        """Merge one batch. If ``source`` is given, skip a batch that was already applied.

        Streaming queries pass their name and batch ID.
        """
        if source and self.has_applied(source, batch_id):
            return
        folders = [*self._folders(), self._write(changes, generation=0)]
        while _should_compact(folders):
            folders[-FOLD_AFTER:] = [self._fold_folders(folders[-FOLD_AFTER:])]
        self._commit = add_commit(
            self._spark,
            self.location,
            self._commit,
            folders=folders,
            applied=self._applied() | ({source: batch_id} if source else {}),
        )

    def _folders(self) -> list[_Folder]:
        return self._commit["folders"] if self._commit else []

    def _applied(self) -> dict[str, int]:
        return self._commit["applied"] if self._commit else {}

    def _read(self, folders: Sequence[_Folder]) -> Tables:
        tables = {}
        for name, schema in self._schemas.items():
            paths = [
                f"{self.location}/{f['path']}/{name}"
                for f in folders
                if name in f["tables"]
            ]
            if paths:
                tables[name] = self._spark.read.schema(schema).parquet(*paths)
            else:
                tables[name] = create_literal_table(self._spark, schema)
        return self._fold(tables)

    def _write(self, tables: Tables, generation: int) -> _Folder:
        path = new_run_folder_name()
        write_tables(f"{self.location}/{path}", tables)
        return _Folder(path=path, tables=sorted(tables), generation=generation)

    def _fold_folders(self, folders: Sequence[_Folder]) -> _Folder:
        merged = self._read(folders)
        names = {name for folder in folders for name in folder["tables"]}
        return self._write(
            {name: merged[name] for name in names}, folders[0]["generation"] + 1
        )


def create_counter_table(
    spark: SparkSession,
    location: str,
    name: str,
    key_schema: str,
    counts: Sequence[str],
) -> MergedTables:
    """Create a single table that sums the ``counts`` columns per key across batches."""

    def sum_counts(tables: Tables) -> Tables:
        key_cols = [column for column in tables[name].columns if column not in counts]
        return {
            name: tables[name]
            .groupBy(*key_cols)
            .agg(*[F.sum(c).alias(c) for c in counts])
        }

    schema = ", ".join([key_schema, *[f"{count_col} bigint" for count_col in counts]])
    return MergedTables(spark, location, {name: schema}, sum_counts)


def _should_compact(folders: Sequence[_Folder]) -> bool:
    latest = folders[-FOLD_AFTER:]
    return (
        len(latest) == FOLD_AFTER
        and latest[0]["generation"] == latest[-1]["generation"]
    )
