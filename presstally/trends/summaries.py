"""Time series summaries per name, per day and per watchlist entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log2,
    sequence,
    struct,
)

from presstally.operators.joins import join_lookup
from presstally.operators.mentions import mentions, with_calendar_day
from presstally.operators.ranking import TOP_TEN, build_rank_lookup
from presstally.workspace import materialize


def summarize_names(articles: DataFrame) -> DataFrame:
    """Summarize each name's first and last appearance, first source, totals and peak day."""
    source = col("sourcecommonname")
    # Order by publication time, then by source with nulls last.
    sort_key = struct("published_at", source.isNull(), source)
    daily_stats = (
        mentions(with_calendar_day(articles), "day", "published_at", "sourcecommonname")
        .groupBy("name", "day")
        .agg(
            F.count("*").alias("mentions"),
            F.min(sort_key).alias("first"),
            F.max("published_at").alias("last_seen"),
        )
    )
    return daily_stats.groupBy("name").agg(
        F.min("first")["published_at"].alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("first")["sourcecommonname"].alias("first_source"),
        F.sum("mentions").alias("mentions"),
        F.count("*").alias("name_days"),
        F.min(struct(-col("mentions"), "day"))["day"].alias("peak_day"),
        F.max("mentions").alias("peak_mentions"),
    )


def summarize_days(counts: DataFrame) -> DataFrame:
    """Compute each day's mention total, distinct and new name counts, top-ten share and entropy.

    Names are grouped into a histogram of mention counts, so each daily window has few rows.
    """
    count = col("mentions")
    num_names = col("names")
    is_new = col("day") == F.min("day").over(Window.partitionBy("name"))
    histogram = (
        counts.withColumn("is_new", is_new)
        .groupBy("day", count)
        .agg(F.count("*").alias("names"), count_if("is_new").alias("new_names"))
    )
    day_window = Window.partitionBy("day")
    num_ranked_above = (
        F.sum(num_names).over(day_window.orderBy(count.desc())) - num_names
    )
    share = col("share")
    return (
        histogram.withColumn("share", count / F.sum(count * num_names).over(day_window))
        .withColumn(
            "leading", least(num_names, greatest(TOP_TEN - num_ranked_above, lit(0)))
        )
        .groupBy("day")
        .agg(
            F.sum(count * num_names).alias("mentions"),
            F.sum(num_names).alias("distinct_names"),
            F.sum("new_names").alias("new_names"),
            (F.sum(count * col("leading")) / F.sum(count * num_names)).alias(
                "top_ten_share"
            ),
            F.sum(num_names * share * -log2(share)).alias("entropy_bits"),
        )
    )


def build_watch_series(counts: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return mentions, rank and share for every day in each watchlist entry's date range."""
    counts = materialize(counts)
    rank_lookup = materialize(build_rank_lookup(counts, ["day"]))
    valid_entries = watchlists.filter(
        col("watched_name").isNotNull() & (col("first_day") <= col("final_day"))
    )
    watched = counts.withColumnRenamed("name", "watched_name").join(
        valid_entries.select("watched_name").distinct(), "watched_name"
    )
    ranked = materialize(
        join_lookup(watched, rank_lookup.drop("group_mentions"), ["day", "mentions"])
    )
    day_totals = rank_lookup.filter(col("rnk") == 1).select("day", "group_mentions")

    date_spine = valid_entries.withColumn(
        "day", explode(sequence("first_day", "final_day"))
    )
    series = join_lookup(date_spine, ranked, ["watched_name", "day"], "left").fillna(
        {"mentions": 0}
    )
    share = (col("mentions") / col("group_mentions")).alias("share")
    return join_lookup(
        series, day_totals, ["day"], "left", keys_like=date_spine
    ).select("watch_id", "day", "list_id", "watched_name", "mentions", "rnk", share)
