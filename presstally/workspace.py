"""Intermediate results, written to shared storage so that they survive executor loss.

A job's lazily evaluated result may still read these tables, so they are cleaned up only when the
job runs in a :func:`scratch` block.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from presstally.filesystem import get_fs_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="presstally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    parent = _scratch_folder.get() or f"{shared_folder(spark)}/presstally"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Scope :func:`new_folder` paths to a temporary directory that is deleted on exit.

    Output that must persist has to be written to a path chosen before entering the block.
    """
    scratch_dir = new_folder(spark, "scratch")
    fs, path = get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs.delete(path, True)


def materialize(
    df: DataFrame,
    path: str | None = None,
    *,
    divided_by: str | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it can be reused without recomputation.

    Besides truncating the lineage, this gives downstream plans accurate size statistics and
    enables column pruning. Row order and partitioning are not preserved. ``path``, if given, must
    not exist. ``divided_by`` is a low-cardinality partition column whose values will be read one
    at a time. ``reader`` is the session that reads the table, and defaults to that of ``df``.
    """
    spark = reader or df.sparkSession
    path = path or new_folder(spark, "stage")
    df.write.parquet(path, partitionBy=divided_by)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to pin its partitioning and the row order within each partition."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()
