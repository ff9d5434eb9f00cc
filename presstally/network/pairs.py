"""Name co-occurrence analysis: daily top pairs, lift, text proximity and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from presstally.functions.names import (
    entry_head,
    entry_offset,
    is_valid_name,
    split_keep_trailing,
)
from presstally.network.casts import STRIPE, members, pair_up, regroup, with_followers
from presstally.network.graph import build_graph
from presstally.operators.joins import join_lookup, bloom_prefilter
from presstally.operators.mentions import filter_with_names
from presstally.operators.ranking import TOP_TEN, top_exact
from presstally.workspace import materialize


def rank_daily_pairs(name_sets: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return each day's top ``k`` pairs by shared articles, from name sets grouped by ``day``.

    The result is exact, but pruning means only a few names per day are paired. Pairs of the most
    frequent names give a lower bound on the k-th highest count, so names in fewer articles than
    that are skipped. A name that occurs in only one name set, and not among its first ``k + 1``
    names, is also skipped because the pairs of those names outrank any pair containing it.
    """
    keys = ["day", "name"]
    set_members = members(name_sets, "day")
    candidates = materialize(
        set_members.groupBy(*keys).agg(
            F.sum("copies").alias("rows"),
            ((count("*") > 1) | (F.min("position") <= k)).alias("can_place"),
        )
    ).filter("can_place")

    def rank_pairs(names: DataFrame) -> DataFrame:
        names = materialize(names.select(*keys))
        prefiltered = bloom_prefilter(set_members, names, keys)
        matched = join_lookup(prefiltered, names, keys, "left_semi", null_safe=True)
        counts = (
            pair_up(regroup(matched, col("name"), "day"), "day")
            .groupBy("day", col("a").alias("name_a"), col("b").alias("name_b"))
            .agg(F.sum("copies").alias("together"))
        )
        return top_exact(counts, ["day"], k, [desc("together"), "name_a", "name_b"])

    seed_pairs = rank_pairs(
        top_exact(candidates, ["day"], 3 * k, [desc("rows"), "name"])
    )
    lower_bounds = materialize(
        seed_pairs.filter(col("rnk") == k).select("day", "together")
    )
    with_bounds = join_lookup(candidates, lower_bounds, ["day"], "left", null_safe=True)
    return rank_pairs(with_bounds.filter(col("rows") >= zeroifnull("together")))


def rank_associations(
    name_sets: DataFrame, min_cooccurrences: int = 3, k: int = 5
) -> DataFrame:
    """Return each name's top ``k`` partners by lift (observed over expected co-occurrences)."""
    graph = build_graph(name_sets, min_cooccurrences)
    # For a given name, lift is proportional to this ratio, so it gives the same ranking.
    affinity = col("together") / col("neighbour_rows")
    order = [affinity.desc(), desc("together"), "neighbour"]
    top_partners = materialize(top_exact(graph.arcs(), ["id"], k, order))
    support_product = col("rows").cast("double") * col("neighbour_rows")
    lift = col("together").cast("double") * _article_count(name_sets) / support_product
    return (
        graph.with_name(top_partners, "neighbour", "partner")
        .join(graph.nodes, "id")
        .select("name", "partner", "together", lift.alias("lift"), "rnk")
    )


def find_frequent_sets(
    name_sets: DataFrame,
    max_size: int = 4,
    min_support: int = 5,
    min_support_ratio: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Find all frequent itemsets of two to ``max_size`` names.

    An itemset must occur in at least ``min_support`` articles and ``min_support_ratio`` of all
    articles. Itemsets grow one name at a time. Each occurrence can only be extended by later
    names in the same name set that were also frequent with the itemset's prefix.
    """
    threshold = max(
        min_support, math.ceil(_article_count(name_sets) * min_support_ratio)
    )
    keys = ["prefix", "name"]
    candidates = members(name_sets).select(
        "cast", "copies", lit("").alias("prefix"), "name"
    )
    levels = []
    for size in range(1, max_size + 1):
        support_counts = candidates.groupBy(*keys).agg(F.sum("copies").alias("support"))
        frequent = materialize(support_counts.filter(col("support") >= threshold))
        levels.append(frequent.withColumn("set_size", lit(size).cast("long")))
        if size < max_size:
            occurrences = join_lookup(
                candidates, frequent.select(*keys), keys, "left_semi"
            )
            prefix_groups = materialize(regroup(occurrences, col("name"), "prefix"))
            candidates = with_followers(prefix_groups, "prefix").select(
                "cast",
                "copies",
                concat("prefix", "a", lit(";")).alias("prefix"),
                explode("followers").alias("name"),
            )
    itemsets = reduce(DataFrame.union, levels).filter(col("set_size") > 1)
    return itemsets.select(concat(*keys).alias("name_set"), "set_size", "support")


def _article_count(name_sets: DataFrame) -> int:
    return name_sets.agg(F.sum("copies")).first()[0] or 0


def count_nearby_pairs(articles: DataFrame, max_distance: int = 100) -> DataFrame:
    """Count how often each pair of names occurs at most ``max_distance`` characters apart.

    Duplicate entries in an article collapse into one weighted position, which is paired only with
    later positions in range. Isolated positions are dropped, and the rest are paired in chunks so
    that a long list is spread across many tasks.
    """
    positions, start, left, right = map(col, ("spots", "start", "one", "other"))
    non_isolated = F.filter(
        positions,
        lambda pos, i: (pos["followers"] > 0)
        | (get(positions, i - 1)["followers"] > 0),
    )
    chunk_overlap = zeroifnull(get(positions, start + STRIPE - 1)["followers"])
    in_range = F.slice(positions, col("index") + 2, left["followers"])
    return (
        _weighted_positions(filter_with_names(articles), max_distance)
        .select(explode(array(non_isolated)).alias("spots"))
        .select(
            positions,
            explode(sequence(lit(0), F.size(positions), lit(STRIPE))).alias("start"),
        )
        .filter(start < F.size(positions))
        .select(F.slice(positions, start + 1, STRIPE + chunk_overlap).alias("spots"))
        .repartition(
            int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        .select(
            positions, posexplode(F.slice(positions, 1, STRIPE)).alias("index", "one")
        )
        .select(left, explode(in_range).alias("other"))
        .filter(left["name"] != right["name"])
        .groupBy(
            least(left["name"], right["name"]).alias("name_a"),
            greatest(left["name"], right["name"]).alias("name_b"),
        )
        .agg(
            F.sum(left["weight"] * right["weight"]).alias("near_count"),
            F.min(right["offset"] - left["offset"]).alias("min_distance"),
        )
    )


def _weighted_positions(articles: DataFrame, max_distance: int) -> DataFrame:
    """Return each article's distinct entries, sorted by offset, as the array ``spots``.

    ``weight`` counts an entry's occurrences and ``followers`` counts the later entries in range.
    To compute the latter, offsets are sorted together with their range ends: the i-th end is then
    preceded by i other ends and by every entry up to the last one in its range.
    """
    entries = col("entries")
    run_starts = col("firsts")
    offsets = col("offsets")
    parsed = transform(
        split_keep_trailing(col("allnames")),
        lambda text: struct(
            entry_offset(text).alias("offset"), entry_head(text).alias("name")
        ),
    )
    valid = F.filter(
        parsed, lambda entry: entry["offset"].isNotNull() & is_valid_name(entry["name"])
    )
    run_boundaries = transform(
        entries, lambda entry, i: when(~entry.eqNullSafe(get(entries, i - 1)), i)
    )
    # Encode offsets as even and range ends as odd, so that an end sorts after an equal offset.
    events = concat(
        transform(offsets, lambda offset: offset * 2),
        transform(offsets, lambda offset: (offset + max_distance) * 2 + 1),
    )
    end_indices = transform(
        sort_array(events), lambda event, i: when(event % 2 == 1, i)
    )

    def build_position(end_index: Column, i: Column) -> Column:
        weight = coalesce(get(run_starts, i + 1), F.size(entries)) - run_starts[i]
        weighted = entries[run_starts[i]].withField("weight", weight.cast("long"))
        return weighted.withField("followers", end_index - 2 * i - 1)

    # Passing an array through a generator stops Spark from recomputing it for each element.
    return (
        articles.select(explode(array(sort_array(valid))).alias("entries"))
        .withColumn("firsts", array_compact(run_boundaries))
        .withColumn(
            "offsets", transform(run_starts, lambda start: entries[start]["offset"])
        )
        .select(
            explode(array(transform(array_compact(end_indices), build_position))).alias(
                "spots"
            )
        )
    )
