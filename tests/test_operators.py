import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from presstally.operators import ranking
from presstally.operators.components import connected_components
from presstally.operators.joins import (
    SaltPlan,
    broadcast_limit,
    join_lookup,
    bloom_prefilter,
    repeated_join,
)
from presstally.operators.sequences import number_rows, running_total
from presstally.workspace import materialize
from tests.builders import collect_sorted, table
from tests.plans import executed_plan

DAY_COUNTS = {
    "tie at the cut": [20, 19, 18, 17, 16, 15, 14, 13, 12, 5, 5, 5, 1],
    "few names": [9, 9, 3],
    "all equal": [1] * 15,
    None: [7] * 10 + [6],
}


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        (day, f"n{index:02d}", count)
        for day, day_counts in DAY_COUNTS.items()
        for index, count in enumerate(day_counts, 1)
    ]
    return table(
        spark, "day string, name string, mentions bigint", rows[::-1]
    ).repartition(5)


def ranks_by_day(ranked):
    rows = collect_sorted(ranked, "day", "name", "rnk")
    return {
        day: [rank for row_day, _, rank in rows if row_day == day] for day in DAY_COUNTS
    }


def test_top_with_ties_keeps_all_ties_at_cutoff(counts):
    assert ranks_by_day(ranking.top_with_ties(counts, ["day"])) == {
        "tie at the cut": [*range(1, 10), 10, 10, 10],
        "few names": [1, 1, 3],
        "all equal": [1] * 15,
        None: [1] * 10,
    }


def test_top_exact_breaks_ties_by_name(counts):
    result = collect_sorted(ranking.top_exact(counts, ["day"]), "name", "rnk")
    assert len(result) == 33
    assert all(name == f"n{rank:02d}" for name, rank in result)


def test_top_exact_rejects_zero_limit(counts):
    with pytest.raises(ValueError, match="at least 1"):
        ranking.top_exact(counts, ["day"], 0)


def test_rank_all_matches_sql_rank_semantics(counts, as_if_large):
    assert ranks_by_day(ranking.rank_all(counts, ["day"])) == {
        day: [1 + sum(other > count for other in day_counts) for count in day_counts]
        for day, day_counts in DAY_COUNTS.items()
    }


def test_nest_and_flatten_ranking_round_trip(counts):
    flat = ranking.top_exact(counts, ["day"])
    nested = ranking.nest_ranking(flat.repartition(7), ["day"])
    assert nested.count() == len(DAY_COUNTS)
    assert collect_sorted(ranking.flatten_ranking(nested, ["day"])) == collect_sorted(
        flat
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_rows_are_numbered_across_partitions(spark, settings, size):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = number_rows(spark.range(size).repartition(5), [desc("id")], "place")
    assert [tuple(row) for row in numbered.collect()] == [
        (size - n, n) for n in range(1, size + 1)
    ]


def test_running_total_accumulates_across_blocks(spark):
    rows = [(key, step, step % 7) for key in "ab" for step in range(40)]
    df = table(spark, "key string, step int, value int", rows)
    result = running_total(
        df, ["key"], "step", floor(col("step") / 6), "value", "total"
    )
    expected = list(accumulate(step % 7 for step in range(40)))
    assert [
        total for *_, total in collect_sorted(result, "key", "step", "total")
    ] == expected * 2


@pytest.fixture(scope="module")
def skewed(spark):
    keys = ["hot"] * 300 + [None] * 100 + [f"cold {index}" for index in range(200)]
    return table(spark, "id int, key string", list(enumerate(keys)))


@pytest.fixture(scope="module")
def lookup(spark):
    return table(
        spark, "key string, value int", [("hot", 1), (None, 2), ("cold 7", 3), ("x", 4)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, as_if_large, how):
    joined = join_lookup(skewed, lookup, ["key"], how)
    expected = skewed.join(lookup, "key", how)
    assert collect_sorted(joined, *expected.columns) == collect_sorted(expected)


def test_null_safe_join_matches_hot_null_key(skewed, lookup, as_if_large):
    joined = join_lookup(skewed, lookup, ["key"], null_safe=True)
    assert collect_sorted(joined.groupBy("value").count()) == [
        (1, 300),
        (2, 100),
        (3, 1),
    ]


def test_salting_splits_hot_keys_and_replicates_only_their_lookup_rows(
    skewed, lookup, as_if_large
):
    salt_plan = SaltPlan(skewed, ["key"])
    bucket_sizes = salt_plan.deal(skewed).groupBy(*salt_plan.join_keys).count()
    assert bucket_sizes.agg(F.max("count")).first()[0] <= 40
    replica_counts = salt_plan.copy(lookup).groupBy("key").count()
    assert collect_sorted(replica_counts) == [
        (None, 5),
        ("cold 7", 1),
        ("hot", 15),
        ("x", 1),
    ]


@pytest.mark.parametrize(
    ("limit", "in_lanes"), [("1MB", False), ("100", True), ("-1", True)]
)
def test_lookup_is_broadcast_only_within_threshold(
    skewed, lookup, settings, limit, in_lanes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    assert ("_lane" in executed_plan(join_lookup(skewed, lookup, ["key"]))) == in_lanes


@pytest.mark.parametrize(
    ("text", "size"), [("512b", 512), ("2k", 2048), ("1GB", 1 << 30)]
)
def test_broadcast_limit_parses_size_units(spark, settings, text, size):
    settings({"spark.sql.autoBroadcastJoinThreshold": text})
    assert broadcast_limit(spark) == size


def test_repeated_join_handles_multiple_lookups_and_unpersists(
    spark, skewed, lookup, as_if_large
):
    with repeated_join(skewed, "key", small=False) as join:
        for lookup_df in (lookup, lookup.filter("value = 3")):
            expected = skewed.join(lookup_df, "key")
            assert collect_sorted(join(lookup_df), *expected.columns) == collect_sorted(
                expected
            )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(1000, 1100)),
        (2000, 2000),
    ]
    components = connected_components(table(spark, "a bigint, b bigint", edges * 2))
    groups = components.groupBy("component").agg(F.min("id"), F.max("id"), F.count("*"))
    assert collect_sorted(groups.drop("component")) == [
        (-1, 1099, 101),
        (0, 299, 300),
        (2000, 2000, 1),
    ]


def test_counted_lookup_marked_large_is_not_broadcast_despite_small_file(skewed):
    df = materialize(skewed)
    key_counts = materialize(df.groupBy("key").count())
    joined = join_lookup(df, key_counts, ["key"], small=False, counted_by="count")
    assert "SortMergeJoin" in executed_plan(joined)
    assert joined.count() == 500


def test_bloom_prefilter_handles_more_keys_than_buckets(spark, monkeypatch):
    monkeypatch.setattr("presstally.operators.joins.FILTER_BUCKETS", 256)
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(20_000), spark.range(1_000), ["id"]
        ).collect()
    }
    assert set(range(1_000)) <= candidate_ids and len(candidate_ids) < 1_500
