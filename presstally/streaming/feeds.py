"""Streaming file sources, and helpers that replay stored tables through them.

A replay backfills a new job: the stored rows are split into batches, which are moved into the
source directory one at a time in arrival order.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    percentile_approx,
    substring,
    when,
    zeroifnull,
)

from presstally import filesystem
from presstally.sources.downloads import is_finished_segment
from presstally.sources.schema import ARCHIVE_SCHEMA
from presstally.sources.segments import SEGMENT_GLOB, SEGMENT_SUFFIX
from presstally.streaming.job import StreamJob

# Target rows per replay batch, and the minimum number of batches.
BATCH_ROWS = 20_000_000
MIN_BATCHES = 3

# Input bytes per shuffle partition in a replay, which uses at least one partition per core.
_BYTES_PER_PARTITION = 256 * 1024**2


def watch_segments(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream segment files in ``folder`` as ``line_text``, reading ``batch_bytes`` per trigger."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes or sys.maxsize)
    return reader.text(f"{folder}/{SEGMENT_GLOB}").toDF("line_text")


def watch_articles(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream archive rows from each ``*.parquet`` file or directory that lands in ``folder``.

    Deliveries must appear atomically and in ``loaded_at`` order. ``batch_bytes`` limits how much
    of a backlog is read per trigger, oldest file first, so each delivery must then be one file.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes or sys.maxsize)
    return reader.schema(ARCHIVE_SCHEMA).parquet(f"{folder}/*.parquet")


def replay_archive(
    job: StreamJob, articles: DataFrame, size: int = BATCH_ROWS
) -> DataFrame:
    """Replay the archive through ``job`` in ``loaded_at`` order and return the result."""
    batched = _assign_batches(articles, col("loaded_at"), size, lit(".parquet"))
    return _replay(
        job, batched.select(*job.columns, "delivery"), "parquet", watch_articles
    )


def replay_downloads(
    job: StreamJob, lines: DataFrame, size: int = BATCH_ROWS
) -> DataFrame:
    """Replay downloaded lines through ``job`` in file timestamp order and return the result."""
    file_time = zeroifnull(substring("file_name", 1, 14).try_cast("long"))
    suffix = when(is_finished_segment(), SEGMENT_SUFFIX).otherwise(".tmp")
    batched = _assign_batches(lines, file_time, size, suffix)
    return _replay(job, batched.select("line_text", "delivery"), "text", watch_segments)


def _assign_batches(
    df: DataFrame, arrival: Column, size: int, suffix: Column
) -> DataFrame:
    """Add a ``delivery`` batch name by ``arrival`` quantile. Equal values share a batch number."""
    num_batches = max(MIN_BATCHES, -(-df.count() // size))
    quantiles = [index / num_batches for index in range(1, num_batches)]
    bounds = percentile_approx(arrival, quantiles, max(10_000, 10 * num_batches))
    batch_number = format_string(
        "%06d", F.size(F.filter("cuts", lambda bound: arrival > bound))
    )
    with_bounds = df.withColumn("cuts", df.agg(bounds).scalar())
    return with_bounds.withColumn("delivery", concat(batch_number, suffix))


def _replay(
    job: StreamJob,
    df: DataFrame,
    file_format: str,
    read_stream: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Stage all batches in one pass, then process them in order. Resumes an interrupted replay."""
    spark = job.spark
    pending_dir = f"{job.folder}/waiting"
    source_dir = f"{job.folder}/inbox"
    if not filesystem.exists(spark, pending_dir):
        staging_dir = filesystem.make_staging_path(pending_dir)
        df.write.partitionBy("delivery").save(staging_dir, file_format)
        filesystem.publish(spark, staging_dir, pending_dir)

    partitions_by_size = (
        filesystem.total_bytes(spark, pending_dir) // _BYTES_PER_PARTITION
    )
    num_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)

    def process_available() -> None:
        job.start(
            read_stream(spark, source_dir), partitions=num_partitions
        ).awaitTermination()

    if filesystem.exists(spark, source_dir):
        process_available()
    for name in filesystem.list_partition_values(spark, pending_dir, "delivery"):
        filesystem.publish(
            spark, f"{pending_dir}/delivery={name}", f"{source_dir}/{name}"
        )
        process_available()
    job.finish()
    return job.result()
