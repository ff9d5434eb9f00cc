"""Lead-time metrics showing which sources are first to report breaking names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_diff, lag, median

from presstally.functions.dates import seconds_between
from presstally.operators.joins import join_lookup
from presstally.operators.mentions import mentions, with_calendar_day
from presstally.workspace import materialize

_SOURCE = "sourcecommonname"
_KEY = ["name", "day"]


def measure_lead_times(articles: DataFrame, min_sources: int = 3) -> DataFrame:
    """Compute each source's ``breaks`` covered, ``firsts`` reported and exact ``median_delay``.

    A name breaks when at least ``min_sources`` sources mention it on a day and none did the day
    before. A source's delay is the number of seconds from the name's first mention that day to
    the source's own first mention. Articles without a source or a valid timestamp are ignored,
    and duplicates do not affect the result.
    """
    valid_articles = with_calendar_day(articles.filter(col(_SOURCE).isNotNull()))
    first_mentions = materialize(
        mentions(valid_articles, "day", _SOURCE, "published_at")
        .groupBy(*_KEY, _SOURCE)
        .agg(F.min("published_at").alias("picked_up"))
    )
    gap_days = date_diff(
        "day", lag("day").over(Window.partitionBy("name").orderBy("day"))
    )
    breaking_names = materialize(
        first_mentions.groupBy(*_KEY)
        .agg(F.min("picked_up").alias("broke"), count("*").alias("sources"))
        .withColumn("is_new", ~gap_days.eqNullSafe(1))
        .filter(col("is_new") & (col("sources") >= min_sources))
    )
    delay = seconds_between(col("broke"), col("picked_up"))
    # The median buffers one count per distinct delay: at most 86,400 (a day's seconds) per source.
    return (
        join_lookup(first_mentions, breaking_names, _KEY, counted_by="sources")
        .groupBy(_SOURCE)
        .agg(
            count("*").alias("breaks"),
            count_if(delay == 0).alias("firsts"),
            median(delay).alias("median_delay"),
        )
    )
