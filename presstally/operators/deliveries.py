"""Deduplicate records that the feed has delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from presstally.operators.ranking import top_exact

RECORD_ID = "gkgrecordid"

# Versions are ordered by load time. The other columns break ties, with nulls lowest.
VERSION_ORDER = ("loaded_at", "allnames", "pubdate")


def filter_with_id(articles: DataFrame) -> DataFrame:
    """Return the rows that have a record id."""
    return articles.filter(col(RECORD_ID).isNotNull())


def filter_missing_id(articles: DataFrame) -> DataFrame:
    """Return the rows with a null record id, which cannot be matched to other rows."""
    return articles.filter(col(RECORD_ID).isNull())


def deduplicate_by_id(articles: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Return the first row by ``order`` for each non-null id.

    Each task drops its duplicates before the shuffle, so a heavily duplicated record is cheap.
    """
    return top_exact(filter_with_id(articles), [RECORD_ID], 1, order).drop("rnk")


def latest_per_id(articles: DataFrame) -> DataFrame:
    """Return the latest version for each non-null id."""
    return deduplicate_by_id(
        articles, [desc_nulls_last(column) for column in VERSION_ORDER]
    )
