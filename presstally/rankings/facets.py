"""Rankings grouped by facet: source, language, country, theme or entity type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from presstally.functions.fields import (
    distinct_countries,
    source_language,
    distinct_themes,
)
from presstally.operators.joins import join_null_safe
from presstally.operators.mentions import (
    TAGGED_LISTS,
    name_counts,
    tagged_mentions,
    aggregate_mentions,
    with_day_key,
)
from presstally.operators.ranking import TOP_TEN, top_exact, top_with_ties


def rank_by_source(articles: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return each source's top names with their ``share`` of its mentions; nulls form one group."""
    group_cols = ["sourcecommonname"]
    # Both branches reuse the same shuffle output, so the archive is scanned once.
    counts = name_counts(articles, *group_cols)
    totals = counts.groupBy(*group_cols).agg(F.sum("mentions").alias("total"))
    share = (col("mentions") / col("total")).alias("share")
    top_names = join_null_safe(top_exact(counts, group_cols, k), totals, group_cols)
    return top_names.select(*group_cols, "name", "mentions", share, "rnk")


def rank_by_language(articles: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return the top ``k`` names per day and source language."""
    language = source_language(col("translationinfo"))
    articles_with_language = with_day_key(articles).withColumn(
        "source_language", language
    )
    return _top_names_by_group(articles_with_language, ["day", "source_language"], k)


def rank_by_country(articles: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return the top ``k`` names per day and country; articles count for every country they cover."""
    country = explode(distinct_countries(col("v2locations")))
    return _top_names_by_group(
        with_day_key(articles).withColumn("country", country), ["day", "country"], k
    )


def rank_by_theme(articles: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return the top ``k`` names per theme; articles count for each of their themes."""
    theme = explode(distinct_themes(col("themes")))
    return _top_names_by_group(articles.withColumn("theme", theme), ["theme"], k)


def _top_names_by_group(
    articles: DataFrame, group_cols: list[str], k: int
) -> DataFrame:
    return top_exact(name_counts(articles, *group_cols), group_cols, k)


def rank_tagged_lists(articles: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return each day's top persons, organizations, themes and locations in a single scan."""
    entity_mentions = tagged_mentions(
        with_day_key(articles), "day", kinds=list(TAGGED_LISTS)
    )
    return top_with_ties(
        aggregate_mentions(entity_mentions, "kind", "day", "name"), ["kind", "day"], k
    )
