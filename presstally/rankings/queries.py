"""Archive ranking jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presstally.operators.mentions import (
    counts_by_date,
    counts_by_day_key,
    name_counts,
    with_day_key,
)
from presstally.operators.ranking import top_with_ties
from presstally.rankings import aliases, cleaned, coverage, facets, periods, register
from presstally.sources.tables import read_articles, read_table
from presstally.workspace import new_folder


def daily_top_names_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's names using only the latest version of each record."""
    latest_articles = cleaned.get_latest_versions(read_articles(spark, data_dir))
    return top_with_ties(counts_by_day_key(latest_articles), ["day"])


def daily_top_names_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's names, counting a syndicated article once, on its first publication date."""
    originals = cleaned.deduplicate_reprints(read_articles(spark, data_dir))
    return top_with_ties(counts_by_day_key(originals), ["day"])


def daily_top_names_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's names after normalizing case, whitespace and Unicode form."""
    return cleaned.rank_normalized(counts_by_day_key(read_articles(spark, data_dir)))


def daily_top_names_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's names, filtering by ``excluded_terms`` instead of the category marker."""
    counts = name_counts(with_day_key(read_articles(spark, data_dir)), "day", mark=None)
    terms = read_table(spark, data_dir, "excluded_terms")
    return top_with_ties(cleaned.exclude_terms(counts, terms), ["day"])


def daily_top_names_canonical(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each day's names after resolving aliases, and write the resolved alias mapping."""
    resolved = aliases.resolve_aliases(read_table(spark, data_dir, "name_aliases"))
    aliases.publish_aliases(resolved, output or new_folder(spark, "aliases"))
    return aliases.rank_canonical(
        counts_by_day_key(read_articles(spark, data_dir)), resolved
    )


def registered_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each name's mentions to the matching entities in the ``referents`` table."""
    entities = read_table(spark, data_dir, "referents")
    return register.link_entities(read_articles(spark, data_dir), entities)


def top_names_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank names by day, week, month, year and over all time."""
    return periods.rank_periods(counts_by_date(read_articles(spark, data_dir)))


def rolling_week_top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank names over the rolling seven-day window ending on each date."""
    return periods.rank_rolling(counts_by_date(read_articles(spark, data_dir)))


def daily_top_names_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank names per local calendar day in each reader time zone."""
    return periods.rank_local_days(read_articles(spark, data_dir))


def top_names_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's names over the whole archive, with their share of its mentions."""
    return facets.rank_by_source(read_articles(spark, data_dir))


def daily_top_names_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's names per source language."""
    return facets.rank_by_language(read_articles(spark, data_dir))


def daily_top_names_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's names in the articles about each country."""
    return facets.rank_by_country(read_articles(spark, data_dir))


def top_names_per_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank names per article theme."""
    return facets.rank_by_theme(read_articles(spark, data_dir))


def daily_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's persons, organizations, themes and locations."""
    return facets.rank_tagged_lists(read_articles(spark, data_dir))


def daily_top_names_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's names by distinct source count, so that no single source dominates."""
    return coverage.rank_by_reach(read_articles(spark, data_dir))


def top_name_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tone (sentiment) metrics for each day's top ten names."""
    return coverage.rank_with_tone(read_articles(spark, data_dir))


def top_name_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name in a daily top ten, return the three articles that mention it most."""
    return coverage.find_top_documents(read_articles(spark, data_dir))
