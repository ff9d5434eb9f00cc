"""Ingest jobs that run on a data directory.

``output`` is a job's output path; it defaults to a new directory in the workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presstally.ingest import counts, loading, records, restatement, validation
from presstally.operators.deliveries import RECORD_ID
from presstally.operators.joins import join_sparse
from presstally.sources.day_tables import OverwriteMode, write_day_table
from presstally.sources.tables import read_articles, read_table, unpack_segment_files
from presstally.workspace import materialize, new_folder


def scan_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the segment files into a typed article table partitioned by day."""
    output = output or new_folder(spark, "articles")
    return loading.load_segments(spark, unpack_segment_files(spark, data_dir), output)


def mention_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the name lists into a table with one row per mention, partitioned by day."""
    mentions = loading.explode_mentions(read_articles(spark, data_dir))
    return write_day_table(
        mentions, output or new_folder(spark, "mentions"), OverwriteMode.REPLACES_TABLE
    )


def export_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as segment lines, partitioned by load date."""
    output = output or new_folder(spark, "export")
    return loading.export_archive(read_articles(spark, data_dir), output)


def compact_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact small segment files into a few large files per day."""
    lines = read_table(spark, data_dir, "segment_lines")
    return loading.compact_downloads(lines, output or new_folder(spark, "compacted"))


def quarantine_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept valid segment lines and quarantine the rest with a rejection reason."""
    output = output or new_folder(spark, "checked")
    lines = read_table(spark, data_dir, "segment_lines")
    rejected = validation.write_accepted_and_quarantined(
        lines, f"{output}/accepted", f"{output}/quarantine"
    )
    return rejected.drop("line_text")


def reconcile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segment files that are missing, truncated, duplicated or not in the publisher's index."""
    index = read_table(spark, data_dir, "segments")
    return validation.reconcile_file_sizes(
        index, read_table(spark, data_dir, "segment_lines")
    )


def upsert_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the downloaded records into a table with one current row per record id."""
    table = records.record_table(spark, output or new_folder(spark, "records"))
    records.bootstrap_from_archive(table, read_articles(spark, data_dir))
    outcomes = records.upsert_lines(table, read_table(spark, data_dir, "segment_lines"))
    current = table.read().select(RECORD_ID, "pubdate", "allnames")
    return join_sparse(current, materialize(outcomes), [RECORD_ID]).fillna(
        {"outcome": "kept"}
    )


def incremental_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored daily counts in weekly batches."""
    table = counts.weekly_count_table(spark, output or new_folder(spark, "counts"))
    counts.apply_weekly_loads(table, read_articles(spark, data_dir))
    return table.read()


def restate_late_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate the daily top ten for late-arriving articles and return the old and new rankings."""
    output = output or new_folder(spark, "report")
    arrival_counts = materialize(
        restatement.count_on_time_and_late(read_articles(spark, data_dir))
    )
    restatement.publish_initial_report(arrival_counts, output)
    return restatement.restate_report(arrival_counts, output)
