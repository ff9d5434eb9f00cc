"""Approximate queries over a data directory.

``output`` is where a job stores its sketches; it defaults to a new directory in the workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presstally.operators.mentions import counts_by_day_key, mentions, with_day_key
from presstally.sketches import count_min, distinct, previews
from presstally.sources.tables import read_articles, read_table
from presstally.workspace import materialize


def approx_distinct_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct name counts per day, per week and overall from stored sketches."""
    sketches = distinct.build_daily_sketches(read_articles(spark, data_dir))
    return distinct.estimate_periods(materialize(sketches, output))


def approx_watched_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the mention count of each watched name from a stored count-min sketch."""
    sketch = materialize(
        count_min.build_sketch(mentions(read_articles(spark, data_dir))), output
    )
    watches = read_table(spark, data_dir, "watchlists").withColumnRenamed(
        "watched_name", "name"
    )
    return count_min.estimate_mentions(sketch, watches).withColumnRenamed(
        "name", "watched_name"
    )


def approx_daily_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with at least 1% of a day's mentions, without counting every name."""
    daily_mentions = mentions(with_day_key(read_articles(spark, data_dir)), "day")
    return previews.find_heavy_hitters(daily_mentions)


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90, p99 and p99.9 of mentions per name."""
    return previews.estimate_quantiles(
        counts_by_day_key(read_articles(spark, data_dir))
    )


def sampled_top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's top ten names from a 10% sample of articles."""
    return previews.rank_sample(read_articles(spark, data_dir))
