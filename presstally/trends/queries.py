"""Entry points for the trend jobs. All of them exclude articles without a valid timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presstally.operators.mentions import counts_by_date
from presstally.operators.ranking import top_with_ties
from presstally.sources.tables import read_articles, read_table
from presstally.trends import leads, movement, summaries


def top_ten_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which names entered, left, rose or fell in the top ten since the previous day."""
    return movement.find_movers(
        top_with_ties(_read_daily_counts(spark, data_dir), ["day"])
    )


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each name's streaks of consecutive days in the daily top ten."""
    return movement.find_streaks(
        top_with_ties(_read_daily_counts(spark, data_dir), ["day"])
    )


def trending_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's names by mentions relative to their average over the previous seven days."""
    return movement.rank_trending(_read_daily_counts(spark, data_dir))


def distinctive_daily_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's names by how specific they are to that day, using TF-IDF."""
    return movement.rank_distinctive(_read_daily_counts(spark, data_dir))


def name_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each name's first appearance, last appearance and peak day."""
    return summaries.summarize_names(read_articles(spark, data_dir))


def daily_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each day's mentions are across names."""
    return summaries.summarize_days(_read_daily_counts(spark, data_dir))


def watchlist_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of mentions, rank and share for each watchlist entry."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return summaries.build_watch_series(_read_daily_counts(spark, data_dir), watchlists)


def source_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources mention breaking names first, and how far the others lag."""
    return leads.measure_lead_times(read_articles(spark, data_dir))


def _read_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_by_date(read_articles(spark, data_dir))
