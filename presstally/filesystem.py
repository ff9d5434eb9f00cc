"""File system operations not provided by Spark's readers and writers.

They use the Hadoop FileSystem API, so paths resolve the same way as in Spark.
"""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_WILDCARD = re.compile(r"[*?\[{\\]")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves the same outside Hadoop."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or directory."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the sorted values of ``column`` from the partition directories in ``folder``."""
    prefix = f"{column}="
    return [
        name[len(prefix) :]
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    ]


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as UTF-8 text."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_small_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Atomically create a small metadata file, failing if ``path`` already exists."""
    staging_path = make_staging_path(path)
    fs, hadoop_path = get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()
    publish(spark, staging_path, path)


def make_staging_path(path: str) -> str:
    """Return a unique sibling of ``path`` for staging output until the write completes."""
    return f"{path}.{uuid.uuid4().hex}.draft"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or directory ``draft`` to ``path``, which must not already exist."""
    fs, target = get_fs_and_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(get_fs_and_path(spark, draft)[1], target):
        raise FileExistsError(f"cannot publish {path}: another writer was first")


def load_glob(spark: SparkSession, reader: DataFrameReader, pattern: str) -> DataFrame:
    """Load the files matching a glob pattern, failing if there are none.

    Spark looks up each glob match again individually, which is slow for thousands of files.
    A flat directory is therefore listed once and filtered with ``pathGlobFilter``.
    """
    folder, _, file_glob = pattern.rpartition("/")
    is_simple_glob = (
        folder and _WILDCARD.search(file_glob) and not _WILDCARD.search(folder)
    )
    if (
        is_simple_glob
        and glob_exists(spark, pattern)
        and not glob_exists(spark, f"{folder}/*/*")
    ):
        return reader.load(folder, pathGlobFilter=file_glob)
    df = reader.load(pattern)
    if len(df._jdf.inputFiles()) == 0:
        raise FileNotFoundError(f"no file matches {pattern}")
    return df
