"""Measure how long daily rankings take to converge after midnight as late data arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, desc, least, lit

from presstally.functions.dates import seconds_between
from presstally.operators.mentions import mentions, with_calendar_day
from presstally.operators.ranking import TOP_TEN, top_exact
from presstally.workspace import materialize

WAIT_HOURS = (0, 2, 6, 24, 72)


def measure_ranking_convergence(
    articles: DataFrame, waits: Sequence[int] = WAIT_HOURS, k: int = TOP_TEN
) -> DataFrame:
    """Compare each day's final top ``k`` names with snapshots ``waits`` hours after the day ends.

    ``loaded_share`` is the fraction of the day's mentions loaded by then. Of the ``final_names``,
    ``names_right`` were already in the top ``k`` and ``ranks_right`` had their final rank.
    """
    day_end = date_add("day", 1).cast("timestamp_ntz")
    delay = seconds_between(day_end, col("loaded_at"))
    loaded_counts = [
        count_if(col("delay") < 3600 * hours).alias(str(hours)) for hours in waits
    ]
    counts = materialize(
        mentions(with_calendar_day(articles).withColumn("delay", delay), "day", "delay")
        .groupBy("day", "name")
        .agg(count("*").alias("mentions"), *loaded_counts)
    )
    snapshot_keys = ["day", "wait_hours"]
    snapshots = counts.unpivot(
        ["day", "name", "mentions"], None, "wait_hours", "loaded"
    )
    snapshots = snapshots.withColumn("wait_hours", col("wait_hours").cast("long"))
    completeness = snapshots.groupBy(*snapshot_keys).agg(
        (F.sum("loaded") / F.sum("mentions")).alias("loaded_share"),
        least(count("*"), lit(k)).alias("final_names"),
    )
    final_ranks = top_exact(counts, ["day"], k).select(
        "day", "name", col("rnk").alias("final_rnk")
    )
    match_counts = (
        top_exact(
            snapshots.filter(col("loaded") > 0),
            snapshot_keys,
            k,
            [desc("loaded"), "name"],
        )
        .join(final_ranks, ["day", "name"])
        .groupBy(*snapshot_keys)
        .agg(
            count("*").alias("names_right"),
            count_if(col("rnk") == col("final_rnk")).alias("ranks_right"),
        )
    )
    return completeness.join(match_counts, snapshot_keys, "left").fillna(0)
