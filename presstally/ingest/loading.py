"""Convert articles between segment files and read-optimized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, posexplode

from presstally.functions.dates import day_key, published_at
from presstally.functions.names import (
    entry_head,
    entry_offset,
    is_valid_name,
    split_keep_trailing,
)
from presstally.operators.mentions import with_day_key, filter_with_names
from presstally.sources.day_tables import OverwriteMode, write_partitioned
from presstally.sources.downloads import filter_finished_segments, stored_bytes
from presstally.sources.segments import read_segments, format_record_line
from presstally.workspace import materialize


def load_segments(spark: SparkSession, pattern: str, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with typed records from matching files and read it back.

    Adds ``published_at`` and partitions the table by its date. Undated records are kept.
    """
    records = (
        read_segments(spark, pattern)
        .withColumn("published_at", published_at(col("pubdate")))
        .withColumn("published_on", col("published_at").cast("date"))
    )
    return write_partitioned(
        records, path, "published_on", OverwriteMode.REPLACES_TABLE
    ).drop("published_on")


def explode_mentions(articles: DataFrame) -> DataFrame:
    """Return one row per mention, with its article, list position and character offset."""
    article_cols = ["gkgrecordid", "sourcecommonname", "day"]
    entries = posexplode(split_keep_trailing(col("allnames"))).alias("index", "entry")
    return (
        with_day_key(filter_with_names(articles))
        .select(*article_cols, entries)
        .select(
            *article_cols,
            (col("index") + 1).cast("long").alias("entry_no"),
            entry_head(col("entry")).alias("name"),
            entry_offset(col("entry")).alias("char_offset"),
        )
        .filter(is_valid_name(col("name")))
    )


def export_archive(articles: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the articles as segment lines, partitioned by load date.

    The ranking jobs read the output with the pattern ``<path>/load_day=*``. Returns the lines
    read back from ``path``.
    """
    load_day = col("loaded_at").cast("date").alias("load_day")
    lines = articles.select(load_day, format_record_line().alias("line_text"))
    return write_partitioned(
        lines, path, "load_day", OverwriteMode.REPLACES_TABLE, file_format="text"
    )


def compact_downloads(lines: DataFrame, path: str) -> DataFrame:
    """Compact segment lines, unchanged, into a few large files partitioned by file name date.

    Only the partitions present in ``lines`` are overwritten. For each of them, returns the number
    of source files and the number of lines and bytes written.
    """
    dated_lines = filter_finished_segments(lines).withColumn(
        "file_day", day_key(col("file_name"))
    )
    output_lines = dated_lines.select("file_day", "line_text")
    written = write_partitioned(
        output_lines,
        path,
        "file_day",
        OverwriteMode.REPLACES_OWN_FOLDERS,
        file_format="text",
    )
    file_count = count_distinct("file_name").alias("source_files")
    source_stats = materialize(dated_lines.groupBy("file_day").agg(file_count))
    # Filter on literal values so partition pruning skips the output of earlier runs.
    is_new_partition = col("file_day").isin(
        [row.file_day for row in source_stats.collect()]
    )
    output_stats = (
        written.filter(is_new_partition)
        .groupBy("file_day")
        .agg(count("*").alias("line_count"), F.sum(stored_bytes()).alias("total_bytes"))
    )
    return source_stats.join(output_stats, "file_day")
