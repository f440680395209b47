"""Locate and read pretrained tokenizer files."""

from __future__ import annotations

import os
from contextlib import closing
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from wordgrove.errors import InvalidSettingError
from wordgrove.sources import filesystem


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidSettingError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{directory.rstrip('/')}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a local file or Hadoop-compatible URI on the driver. Executors do not need access."""
    if not urlparse(path).scheme:
        return Path(path).read_bytes()
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())
