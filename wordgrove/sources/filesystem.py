"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory or glob."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_hidden_files(
    spark: SparkSession, path: str, look_inside: bool
) -> dict[str, str]:
    """Map the names of hidden files (prefixed with ``_`` or ``.``) to their URIs.

    Checks ``path`` itself if it is a file, or its direct children if ``look_inside`` is set.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        statuses = [fs.getFileStatus(hadoop_path)]
    else:
        statuses = (
            fs.globStatus(resolve_hadoop_path(spark, f"{path}/[_.]*")[1])
            if look_inside
            else []
        )
    files = [status.getPath() for status in statuses or [] if status.isFile()]
    return {
        file.getName(): file.toUri().toString()
        for file in files
        if file.getName()[0] in "_."
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(
    spark: SparkSession, path: str, text: str, temp_path: str
) -> None:
    """Create a small file atomically by writing to ``temp_path`` and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_hadoop_path = resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(temp_hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(temp_hadoop_path, hadoop_path):
        raise FileExistsError(f"could not create {path}; is another job writing there?")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
