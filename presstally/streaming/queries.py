"""Entry points that run the streaming jobs by replaying the tables in a data directory.

``output`` holds a job's checkpoint and tables, and defaults to a new workspace directory. Pass
the same directory again to resume a stopped job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presstally.sources.tables import read_articles, read_table
from presstally.streaming.alerts import WatchAlerts
from presstally.streaming.closing import ClosedDays
from presstally.streaming.episodes import NameEpisodes
from presstally.streaming.feeds import replay_archive, replay_downloads
from presstally.streaming.leaders import DailyTopNames, HourlyTopNames
from presstally.streaming.redeliveries import FirstDeliveries, RevisedCounts
from presstally.workspace import new_folder


def stream_daily_top_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the strict daily top ten as segment files arrive."""
    job = DailyTopNames(spark, output or new_folder(spark, "daily-leaders"))
    return replay_downloads(job, read_table(spark, data_dir, "segment_lines"))


def stream_last_hour_top_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top ten names over one-hour windows that slide every 15 minutes."""
    job = HourlyTopNames(spark, output or new_folder(spark, "hourly-leaders"))
    return replay_archive(job, read_articles(spark, data_dir))


def stream_closed_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Finalize each day's top ten at its late-arrival cutoff and quarantine late articles."""
    job = ClosedDays(spark, output or new_folder(spark, "closed-days"))
    return replay_archive(job, read_articles(spark, data_dir))


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate records by ID, keeping the first no matter how late a duplicate arrives."""
    job = FirstDeliveries(spark, output or new_folder(spark, "first-deliveries"))
    deduplicated = replay_archive(job, read_articles(spark, data_dir))
    return deduplicated.select("gkgrecordid", "loaded_at", "pubdate", "allnames")


def stream_revised_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily counts, retracting a record's previous mentions when it is revised."""
    job = RevisedCounts(spark, output or new_folder(spark, "revised-counts"))
    return replay_archive(job, read_articles(spark, data_dir))


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert as soon as a watched name reaches its daily threshold."""
    watchlists = read_table(spark, data_dir, "watchlists")
    job = WatchAlerts(spark, output or new_folder(spark, "alerts"), watchlists)
    return replay_archive(job, read_articles(spark, data_dir))


def stream_name_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each name's mentions into episodes using a six-hour inactivity gap."""
    job = NameEpisodes(spark, output or new_folder(spark, "episodes"))
    return replay_archive(job, read_articles(spark, data_dir))
