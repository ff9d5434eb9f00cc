"""Entry points that run the network jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presstally.network import centrality, communities, outlets, pairs, stories
from presstally.network.graph import build_graph
from presstally.operators.mentions import name_counts, with_calendar_day, with_day_key
from presstally.sources.tables import read_articles


def nearby_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs of names that occur within 100 characters of each other."""
    return pairs.count_nearby_pairs(read_articles(spark, data_dir))


def similar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar outlets for each major outlet, by the names they mention."""
    return outlets.rank_similar_sources(read_articles(spark, data_dir))
