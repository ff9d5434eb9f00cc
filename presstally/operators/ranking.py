"""Ranks and top-k lists within groups.

For the top-k operators, Spark applies the limit within each task before the shuffle (for ``k``
up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default), so the task that
processes a skewed group receives only each upstream task's top rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from presstally.operators.joins import join_lookup
from presstally.workspace import materialize

TOP_TEN = 10


def top_with_ties(
    counts: DataFrame, group: Sequence[str], k: int = TOP_TEN, by: str = "mentions"
) -> DataFrame:
    """Return each group's rows ranked ``k`` or better by descending ``by``, with rank ``rnk``.

    Ties share a rank and leave a gap after it, so a group can return more than ``k`` rows.
    """
    window = Window.partitionBy(*group).orderBy(desc(by))
    return _filter_by_rank(counts, F.rank().over(window), k)


def top_exact(
    rows: DataFrame,
    group: Sequence[str],
    k: int = TOP_TEN,
    order: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 as ``rnk``.

    The default order is mentions descending, then name, which makes the result deterministic.
    """
    window = Window.partitionBy(*group).orderBy(*(order or (desc("mentions"), "name")))
    return _filter_by_rank(rows, row_number().over(window), k)


def _filter_by_rank(rows: DataFrame, rank: Column, k: int) -> DataFrame:
    if k < 1:
        raise ValueError(f"the list length must be at least 1, not {k}")
    # Cast last: Spark applies the window group limit only if the filter uses the uncast rank.
    top_rows = rows.withColumn("rnk", rank).filter(col("rnk") <= k)
    return top_rows.withColumn("rnk", col("rnk").cast("long"))


def mode_per_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return the most frequent non-null ``value`` per ``key``, choosing the smallest on ties.

    Spark's ``mode`` gives the same result, but builds and shuffles a hash table for every key.
    """
    counts = rows.dropna(subset=value).groupBy(key, value).count()
    return counts.groupBy(key).agg(
        F.min(struct(-col("count"), value))[value].alias(value)
    )


def build_rank_lookup(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Map each group's ``mentions`` values to their ``rnk`` and the total ``group_mentions``.

    A group with N mentions has fewer than sqrt(2N) distinct counts, so the window partitions stay
    small however many names the group has.
    """
    group_window = Window.partitionBy(*group)
    preceding = group_window.orderBy(desc("mentions")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        counts.groupBy(*group, "mentions")
        .agg(count("*").alias("names"))
        .select(
            *group,
            "mentions",
            (coalesce(F.sum("names").over(preceding), lit(0)) + 1).alias("rnk"),
            F.sum(col("names") * col("mentions"))
            .over(group_window)
            .alias("group_mentions"),
        )
    )


def rank_all(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rank every row as in :func:`top_with_ties`, without sorting any full group."""
    counts = materialize(counts)
    rank_lookup = materialize(build_rank_lookup(counts, group).drop("group_mentions"))
    return join_lookup(counts, rank_lookup, [*group, "mentions"], null_safe=True)


def as_entries(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Select the group columns and an ``entry`` struct of name and mentions."""
    return counts.select(*group, struct("name", "mentions").alias("entry"))


def collect_entries(ranking: DataFrame, group: Sequence[str]) -> DataFrame:
    """Collect each group's entries into the unordered array ``top``.

    Intended for the output of :func:`top_exact`, which bounds the array size.
    """
    return (
        as_entries(ranking, group)
        .groupBy(*group)
        .agg(collect_list("entry").alias("top"))
    )


def sort_entries(entries: Column) -> Column:
    """Sort an array of entries by mentions descending, then by name."""
    keyed = transform(
        entries, lambda entry: struct(-entry["mentions"], entry.alias("entry"))
    )
    return sort_array(keyed)["entry"]


def nest_ranking(ranking: DataFrame, group: Sequence[str]) -> DataFrame:
    """Nest an exact top-k into one row per group, with its entries in rank order as ``top``."""
    return collect_entries(ranking, group).withColumn("top", sort_entries(col("top")))


def flatten_ranking(nested: DataFrame, group: Sequence[str]) -> DataFrame:
    """Invert :func:`nest_ranking`, returning one row per entry with its position as ``rnk``."""
    exploded = nested.select(*group, posexplode("top").alias("index", "entry"))
    return exploded.select(
        *group, "entry.*", (col("index") + 1).cast("long").alias("rnk")
    )
