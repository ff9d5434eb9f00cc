"""Rank changes, streaks and trend scores for names.

The inputs have one row per date and name, so a window partitioned by name is bounded by the
number of days, regardless of how often the name is mentioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    lit,
    ln,
    unix_date,
    when,
    zeroifnull,
)

from presstally.operators.ranking import TOP_TEN, top_exact
from presstally.workspace import materialize


def find_movers(rankings: DataFrame) -> DataFrame:
    """Compare each day's ranking with the previous calendar day's."""
    rank = col("rnk")
    previous_rank = col("previous_rnk")
    day_offset = col("ahead")
    rank_pairs = (
        rankings.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(date_add("day", day_offset).alias("day"), "name")
        .agg(
            F.max(when(day_offset == 0, rank)).alias("rnk"),
            F.max(when(day_offset == 1, rank)).alias("previous_rnk"),
        )
    )
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        rank_pairs.withColumn(
            "has_news", count(rank).over(Window.partitionBy("day")) > 0
        )
        .filter("has_news")
        .select("day", "name", rank, previous_rank, movement.alias("movement"))
    )


def find_streaks(rankings: DataFrame) -> DataFrame:
    """Return each run of consecutive calendar days on which a name appears in ``rankings``."""
    # Gaps and islands: the date minus the row number is constant within a run of consecutive days.
    row_number = F.row_number().over(Window.partitionBy("name").orderBy("day"))
    return (
        rankings.withColumn("run", unix_date("day") - row_number)
        .groupBy("name", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("final_day"),
            count("*").alias("day_count"),
            F.min("rnk").alias("best_rnk"),
            F.sum("mentions").alias("mentions"),
        )
        .drop("run")
    )


def rank_trending(counts: DataFrame, days: int = 7, k: int = TOP_TEN) -> DataFrame:
    """Rank each day's names by the ratio of mentions to their daily mean over the prior ``days``.

    Add-one smoothing of the mean keeps the score finite for names with no prior mentions.
    """
    lookback = (
        Window.partitionBy("name").orderBy(unix_date("day")).rangeBetween(-days, -1)
    )
    score = days * col("mentions") / (col("prior_mentions") + days)
    with_prior = counts.withColumn(
        "prior_mentions", zeroifnull(F.sum("mentions").over(lookback))
    )
    return top_exact(
        with_prior.withColumn("score", score), ["day"], k, [desc("score"), "name"]
    )


def rank_distinctive(counts: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Rank each day's names by TF-IDF with days as documents, excluding names seen every day."""
    counts = materialize(counts)
    total_days = counts.select("day").distinct().count()
    doc_frequency = col("name_days")
    scored = (
        counts.withColumn("name_days", count("*").over(Window.partitionBy("name")))
        .filter(doc_frequency < total_days)
        .withColumn("score", col("mentions") * ln(total_days / doc_frequency))
    )
    return top_exact(scored, ["day"], k, [F.round("score", 9).desc(), "name"])
