"""Rankings by calendar period, rolling window and local day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    convert_timezone,
    date_add,
    inline,
    lit,
    struct,
    zeroifnull,
)

from presstally.functions.dates import enclosing_periods
from presstally.operators.joins import join_null_safe
from presstally.operators.mentions import (
    name_counts,
    aggregate_mentions,
    with_calendar_day,
)
from presstally.operators.ranking import TOP_TEN, top_exact, top_with_ties

GRAINS = ("day", "week", "month", "year", "all")
READER_ZONES = ("America/New_York", "Asia/Kolkata", "Pacific/Auckland")


def rank_periods(
    counts: DataFrame, grains: Sequence[str] = GRAINS, k: int = TOP_TEN
) -> DataFrame:
    """Roll up daily counts to each grain and return the top ``k`` names per period."""
    return _top_names_by_period(counts, enclosing_periods(col("day"), grains), k)


def rank_rolling(counts: DataFrame, days: int = 7, k: int = TOP_TEN) -> DataFrame:
    """Return the top ``k`` names in the window of ``days`` calendar days ending on each date."""
    window_ends = [
        struct(date_add("day", offset).alias("day")) for offset in range(days)
    ]
    return _top_names_by_period(counts, array(*window_ends), k)


def rank_local_days(
    articles: DataFrame, time_zones: Sequence[str] = READER_ZONES, k: int = TOP_TEN
) -> DataFrame:
    """Return the top ``k`` names per local calendar day in each of the ``time_zones``.

    Mentions are aggregated once, grouped by their local dates in all zones, then exploded by zone.
    """
    date_cols = {
        f"zone_{index}": convert_timezone(lit("UTC"), lit(zone), "published_at").cast(
            "date"
        )
        for index, zone in enumerate(time_zones)
    }
    local_days = [
        struct(lit(zone).alias("time_zone"), col(date_col).alias("day"))
        for zone, date_col in zip(time_zones, date_cols)
    ]
    counts = name_counts(with_calendar_day(articles).withColumns(date_cols), *date_cols)
    return _top_names_by_period(counts, array(*local_days), k, [*date_cols])


def _top_names_by_period(
    counts: DataFrame, periods: Column, k: int, date_cols: Sequence[str] = ("day",)
) -> DataFrame:
    """Roll up counts keyed by ``date_cols`` into ``periods``, an array of structs, and rank names.

    The k-th largest count on any date in a period is a lower bound for that period's top names.
    Names with a lower overall total are pruned, so tasks never hold sums for the many rare names.
    """
    period_cols = counts.select(inline(periods)).columns
    lower_bounds = (
        top_exact(counts, date_cols, k)
        .filter(col("rnk") == k)
        .select(inline(periods), "mentions")
        .groupBy(*period_cols)
        .agg(F.max("mentions").alias("floor"))
    )
    # Each name has only a few rows per date, so even the most mentioned one causes little skew.
    # Set the partition count explicitly, as Spark would base it on the size before the explode.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded = (
        counts.repartition(num_partitions, "name")
        .withColumn("in_all", F.sum("mentions").over(Window.partitionBy("name")))
        .select(inline(periods), "name", "mentions", "in_all")
    )
    candidates = join_null_safe(
        exploded, broadcast(lower_bounds), period_cols, "left"
    ).filter(col("in_all") >= zeroifnull("floor"))
    return top_with_ties(
        aggregate_mentions(candidates, *period_cols, "name", weight=col("mentions")),
        period_cols,
        k,
    )
