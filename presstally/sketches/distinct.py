"""Approximate distinct name counts per period, using daily HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
)

from presstally.functions.dates import enclosing_periods
from presstally.operators.mentions import mentions, with_calendar_day

# 2**14 registers: at most 16 KB per day, with a standard error of 0.8%.
REGISTER_BITS = 14


def build_daily_sketches(articles: DataFrame) -> DataFrame:
    """Return ``(day, sketch)`` for each date with mentions. Shuffles only sketches, not names."""
    daily_mentions = mentions(with_calendar_day(articles), "day")
    return daily_mentions.groupBy("day").agg(
        hll_sketch_agg("name", REGISTER_BITS).alias("sketch")
    )


def estimate_periods(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "all")
) -> DataFrame:
    """Merge daily sketches to estimate ``distinct_names`` for every period at each grain."""
    return (
        sketches.select(inline(enclosing_periods(col("day"), grains)), "sketch")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_names"))
    )
