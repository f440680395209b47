"""Read text files as numbered lines, with support for hidden files."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    unhex,
    url_decode,
)

from wordgrove.sources import filesystem


def read_lines(
    spark: SparkSession, path: str, with_hidden: bool
) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of ``file``, ``block``, ``line_no`` and ``line``, plus the list of files.

    Sort by ``block`` and ``line_no`` to restore line order. The file list includes empty files.
    Spark skips hidden files (prefixed with ``_`` or ``.``); they are read here if ``path`` points
    directly to one or ``with_hidden`` is set.
    """
    hidden_files = filesystem.list_hidden_files(spark, path, look_inside=with_hidden)
    source_dfs = [spark.read.text(path, lineSep="\n")]
    if hidden_files:
        # A ViewFs mount table exposes the files under non-hidden aliases without copying them.
        mount_table = f"hidden{uuid.uuid4().hex}"
        aliases = {
            f"/x{name.encode().hex()}": uri for name, uri in hidden_files.items()
        }
        links = {
            f"fs.viewfs.mounttable.{mount_table}.link.{alias}": uri
            for alias, uri in aliases.items()
        }
        paths = [f"viewfs://{mount_table}{alias}" for alias in aliases]
        source_dfs.append(spark.read.options(**links).text(paths, lineSep="\n"))
    file_cols = [
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))),
        unhex(substr("_metadata.file_name", lit(2))).cast("string"),
    ]
    line_dfs = [
        source_df.select(
            file_col.alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_no"),
            col("value").alias("line"),
        )
        for source_df, file_col in zip(source_dfs, file_cols)
    ]
    files = [*map(unquote, source_dfs[0].inputFiles()), *hidden_files]
    return line_dfs[0].union(line_dfs[1]) if hidden_files else line_dfs[0], files
