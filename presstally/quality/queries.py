"""Data quality jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presstally.functions.names import NAME_RULES
from presstally.operators.mentions import name_counts
from presstally.quality import feed, lateness, names
from presstally.sources.tables import read_articles


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile article fields by completeness and size to show which are expensive to scan."""
    return feed.profile_fields(read_articles(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day how much each cleaning step removes before mentions are counted."""
    return feed.compute_cleaning_funnel(read_articles(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages: runs of 15-minute slots with no published articles."""
    gaps = feed.find_gaps(read_articles(spark, data_dir))
    return gaps.withColumnRenamed("slots", "quarter_hours")


def ranking_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each day's top ten converges to the final ranking over the next three days."""
    return lateness.measure_ranking_convergence(read_articles(spark, data_dir))


def name_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names whose totals depend on the name rule."""
    return names.compare_rules(
        read_articles(spark, data_dir), list(NAME_RULES.values())
    )


def source_boilerplate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bylines and other boilerplate: names that appear in nearly all of a source's articles."""
    return names.find_boilerplate(read_articles(spark, data_dir))


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases: pairs of names with an edit distance of one."""
    return names.find_spelling_variants(name_counts(read_articles(spark, data_dir)))
