"""Publish a daily report on schedule and restate it when articles arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from presstally.functions.dates import late_arrival_cutoff
from presstally.operators.mentions import mentions, with_calendar_day
from presstally.operators.ranking import TOP_TEN, top_with_ties
from presstally.sources.day_tables import OverwriteMode, write_partitioned
from presstally.workspace import materialize

REPORT_SCHEMA = "day date, name string, mentions bigint, rnk bigint"


def count_on_time_and_late(articles: DataFrame) -> DataFrame:
    """Count mentions per day and name as ``on_time`` (loaded before the cutoff) or ``late``."""
    is_late = col("loaded_at") >= late_arrival_cutoff(col("day"))
    return (
        mentions(
            with_calendar_day(articles).withColumn("is_late", is_late), "day", "is_late"
        )
        .groupBy("day", "name")
        .agg(
            count_if(~col("is_late")).alias("on_time"),
            count_if("is_late").alias("late"),
        )
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the current report from ``path``."""
    return (
        spark.read.schema(REPORT_SCHEMA)
        .parquet(path)
        .select("day", "name", "mentions", "rnk")
    )


def publish_initial_report(counts: DataFrame, path: str, k: int = TOP_TEN) -> None:
    """Write each day's top ``k`` names as of the late-arrival cutoff to a new directory."""
    on_time = counts.select("day", "name", col("on_time").alias("mentions"))
    top_names = top_with_ties(on_time.filter(col("mentions") > 0), ["day"], k)
    write_partitioned(top_names, path, "day", OverwriteMode.FAILS)


def restate_report(counts: DataFrame, path: str, k: int = TOP_TEN) -> DataFrame:
    """Overwrite only the report's day partitions that have late mentions.

    Returns the previous report (``first_*`` columns) joined with the restated one (``final_*``).
    """
    previous = materialize(read_report(counts.sparkSession, path))
    totals = counts.select(
        "day", "name", (col("on_time") + col("late")).alias("mentions")
    )
    late_days = counts.filter(col("late") > 0).select("day").distinct()
    corrected = top_with_ties(totals, ["day"], k).join(late_days, "day")
    restated = write_partitioned(
        corrected, path, "day", OverwriteMode.REPLACES_OWN_FOLDERS
    )

    def add_prefix(report: DataFrame, prefix: str) -> DataFrame:
        return report.withColumnsRenamed(
            {name: prefix + name for name in ("mentions", "rnk")}
        )

    return add_prefix(previous, "first_").join(
        add_prefix(restated, "final_"), ["day", "name"], "full"
    )
