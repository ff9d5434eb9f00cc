"""Approximate ranking previews: heavy hitters, count quantiles and sampled top-k."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    count,
    desc,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
)

from presstally.operators.mentions import name_counts
from presstally.operators.ranking import TOP_TEN

# With this many counters, a frequent-items sketch's error is below 0.1% of the total count.
TRACKED_NAMES = 3_000
_TRACKING_ERROR = 0.001

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def find_heavy_hitters(mentions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every name with at least ``min_share`` of its day's mentions.

    False positives are less than 0.2 percentage points below ``min_share``.
    Each task keeps a fixed number of counters per day, and only those are shuffled.
    """
    share_lower_bound = min_share - 2 * _TRACKING_ERROR
    if share_lower_bound < _TRACKING_ERROR:
        raise ValueError(f"a share of {min_share} is too close to the sketch's error")
    max_items = lit(math.ceil(1 / share_lower_bound))
    top_names = call_function(
        "approx_top_k", col("name"), max_items, lit(TRACKED_NAMES)
    )
    estimate = col("estimated_mentions")
    total = col("day_mentions")
    return (
        mentions.groupBy("day")
        .agg(top_names.alias("leaders"), count("*").alias("day_mentions"))
        .select("day", inline("leaders").alias("name", "estimated_mentions"), total)
        .filter(estimate >= (min_share - _TRACKING_ERROR) * total)
    )


def estimate_quantiles(
    counts: DataFrame, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate daily quantiles of mentions per name; ``per_milles`` are levels in thousandths."""
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    return (
        counts.groupBy("day")
        .agg(
            count("*").alias("distinct_names"),
            percentile_approx("mentions", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", posexplode("quantiles").alias("index", "estimated_mentions"))
        .withColumn("per_mille", get(lit(list(per_milles)), "index").cast("long"))
        .select("day", "per_mille", "distinct_names", "estimated_mentions")
    )


def rank_sample(
    articles: DataFrame, downsample_factor: int = 10, k: int = TOP_TEN, seed: int = 0
) -> DataFrame:
    """Return the top ``k`` names in a random sample of articles, with counts scaled up."""
    counts = name_counts(
        articles.select("allnames").sample(1 / downsample_factor, seed)
    )
    estimates = counts.select(
        "name", (col("mentions") * downsample_factor).alias("estimated_mentions")
    )
    sort_order = [desc("estimated_mentions"), asc("name")]
    rank = row_number().over(Window.orderBy(*sort_order)).cast("long")
    return estimates.orderBy(*sort_order).limit(k).withColumn("rnk", rank)
