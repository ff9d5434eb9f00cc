"""A count-min sketch of all mentions, stored as a table of counters that any query can join to.

Each name increments one counter per hash function, and its estimate is their minimum. It never
underestimates, and with probability 1 - exp(-DEPTH) overestimates by less than e / WIDTH of all
mentions: 99.3% and 0.004% with these settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lit, pmod, xxhash64

from presstally.operators.mentions import aggregate_mentions

DEPTH = 5
WIDTH = 2**16


def _counters(name: Column) -> Column:
    hashes = [xxhash64(lit(row), name) for row in range(DEPTH)]
    counters = [
        row * WIDTH + pmod(hash_value, WIDTH) for row, hash_value in enumerate(hashes)
    ]
    return explode(array(*counters)).alias("counter")


def build_sketch(mentions: DataFrame) -> DataFrame:
    """Return ``(counter, mentions)`` for all DEPTH * WIDTH counters. Merge sketches by summing."""
    zero_counters = mentions.sparkSession.range(DEPTH * WIDTH).select("id", lit(0))
    increments = mentions.select(_counters(col("name")), lit(1).alias("weight"))
    return aggregate_mentions(
        increments.union(zero_counters), "counter", weight=col("weight")
    )


def estimate_mentions(sketch: DataFrame, names: DataFrame) -> DataFrame:
    """Return ``estimated_mentions`` for each distinct, non-null ``name``."""
    distinct_names = names.select("name").dropna().distinct()
    return (
        distinct_names.select("name", _counters(col("name")))
        # Safe to broadcast: a sketch always has DEPTH * WIDTH rows and two numeric columns.
        .join(broadcast(sketch), "counter")
        .groupBy("name")
        .agg(F.min("mentions").alias("estimated_mentions"))
    )
