"""Machine learning jobs that run against a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from presstally.learning import beats, forecasting, kinds, referents, tone
from presstally.operators.mentions import counts_by_date, counts_by_day_key
from presstally.sources.tables import read_articles, read_table

# Default train/test split: predictive jobs train on news before this time and test on the rest.
TRAINING_CUTOFF = datetime(2024, 3, 11)


def forecast_name_mentions(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast mentions of the top 100 names one day ahead, for the week starting at the cutoff."""
    counts = counts_by_date(read_articles(spark, data_dir))
    return forecasting.forecast_mentions(counts, cutoff.date())


def predict_top_ten(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the probability that each of a day's top 50 names is in the next day's top ten."""
    counts = counts_by_date(read_articles(spark, data_dir))
    return forecasting.predict_leaders(counts, cutoff.date())


def classify_name_kind(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Classify each name as a person, organization or place based on its spelling."""
    return kinds.classify_names(read_articles(spark, data_dir), cutoff)


def daily_top_names_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's persons, organizations and places, including untagged names."""
    articles = read_articles(spark, data_dir)
    classified = kinds.classify_names(articles, datetime.max)
    return kinds.rank_by_kind(counts_by_day_key(articles), classified)


def predict_article_tone(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return each test article's actual tone and a prediction from its names, themes and source."""
    return tone.predict_tone(read_articles(spark, data_dir), cutoff)


def cluster_names_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequent names into twelve news beats by the themes of their articles."""
    return beats.cluster_beats(read_articles(spark, data_dir)).names


def disambiguate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve written names to entities, and rank those entities across the archive."""
    return referents.rank_referents(_load_resolved_mentions(spark, data_dir))


def daily_top_referents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's entities after resolving short forms and disambiguating homonyms."""
    return referents.rank_daily_referents(
        _load_resolved_mentions(spark, data_dir, "day")
    )


def _load_resolved_mentions(
    spark: SparkSession, data_dir: str, *group_keys: str
) -> DataFrame:
    alias_edits = read_table(spark, data_dir, "name_aliases")
    return referents.resolve_mentions(
        read_articles(spark, data_dir), alias_edits, group_keys
    )
