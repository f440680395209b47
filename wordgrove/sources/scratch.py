"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss, so a job only recomputes the
work since the last such table. Each process stores its tables in its own folder, which is
deleted on exit. Long-running processes can clean up sooner with :func:`scratch_scope`.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from wordgrove.errors import InvalidSettingError
from wordgrove.sources import filesystem

_RUN_FOLDER = f"wordgrove-{uuid.uuid4().hex}"
_run_folders: set[str] = set()
_run_folder_lock = threading.Lock()
_paths_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_paths", default=None
)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path, accessible to all executors until this process exits."""
    path = f"{_get_run_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    if (scoped_paths := _paths_in_scope.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch paths allocated inside the block when it exits."""
    paths: list[str] = []
    token = _paths_in_scope.set(paths)
    try:
        yield
    finally:
        _paths_in_scope.reset(token)
        for path in paths:
            _delete_scratch_path(spark, path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch space and reading it back."""
    return RollingTable(rows.sparkSession, purpose).replace(rows)


@contextmanager
def temporary(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the block exits."""
    with RollingTable(rows.sparkSession, purpose) as table:
        yield table.replace(rows)


class RollingTable:
    """Checkpointed loop state: each :meth:`replace` writes a new table and deletes the old one."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._purpose = purpose
        self._path: str | None = None

    def __enter__(self) -> RollingTable:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the rows, which may be derived from the previous state, and read them back."""
        path = scratch_path(self._spark, self._purpose)
        rows.write.parquet(path)
        self.close()
        self._path = path
        return self._spark.read.schema(rows.schema).parquet(path)

    def close(self) -> None:
        """Delete the most recently written table."""
        if self._path:
            _delete_scratch_path(self._spark, self._path)
            self._path = None


def _get_run_folder(spark: SparkSession) -> str:
    """This process's own folder inside the one that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out, and then uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    with _run_folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise InvalidSettingError(
                "set spark.checkpoint.dir to a folder that all executors reach"
            )
        folder = f"{(checkpoint_dir or 'file:' + tempfile.gettempdir()).rstrip('/')}/{_RUN_FOLDER}"
        if folder not in _run_folders:
            _run_folders.add(folder)
            atexit.register(_remove_at_exit, spark, folder)
    return folder


def _remove_at_exit(spark: SparkSession, run_folder: str) -> None:
    with suppress(Py4JError, ConnectionError):
        _delete_scratch_path(spark, run_folder)


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path only if it is within this process's randomly named run folder.

    This is the only place where the library deletes files.
    """
    if _RUN_FOLDER in path.split("/"):
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
