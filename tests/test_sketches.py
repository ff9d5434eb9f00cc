"""Check that estimates meet their stated error bounds, using exact counts from plain Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod, when

from presstally.sketches import count_min, previews, queries
from tests.builders import collect_sorted, table
from tests.plain_news import read_news


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def daily_counts(data_dir):
    counts = defaultdict(Counter)
    for item in read_news(data_dir):
        if item.names:
            counts[item.day_key].update(item.names)
    return counts


def test_distinct_names(spark, data_dir, tmp_path):
    exact = defaultdict(set)
    for item in read_news(data_dir):
        if item.day and item.names:
            monday = item.day - timedelta(days=item.day.weekday())
            for period in (("day", item.day), ("week", monday), ("all", None)):
                exact[period].update(item.names)
    estimates = collect_sorted(
        queries.approx_distinct_names(spark, data_dir, str(tmp_path / "days"))
    )
    assert {(grain, start) for grain, start, _ in estimates} == exact.keys()
    for grain, start, estimate in estimates:
        assert estimate == pytest.approx(len(exact[grain, start]), rel=0.03, abs=2)
    sketches = pq.read_table(tmp_path / "days")["sketch"].to_pylist()
    assert len(sketches) == sum(grain == "day" for grain, _ in exact)
    assert max(map(len, sketches)) < 17_000


def test_watched_counts(spark, data_dir, tmp_path):
    exact = sum(daily_counts(data_dir).values(), Counter())
    watched = set(
        pq.read_table(f"{data_dir}/watchlists.parquet")["watched_name"].to_pylist()
    )
    estimates = dict(
        collect_sorted(
            queries.approx_watched_counts(spark, data_dir, str(tmp_path / "s"))
        )
    )
    assert estimates.keys() == watched - {None}
    errors = [estimate - exact[name] for name, estimate in estimates.items()]
    assert min(errors) >= 0
    assert (
        sum(error > math.ceil(exact.total() / 10_000) for error in errors)
        <= len(errors) / 100
    )
    assert pq.read_table(tmp_path / "s").num_rows == count_min.DEPTH * count_min.WIDTH


def test_heavy_hitters(spark, data_dir):
    exact = daily_counts(data_dir)
    result = collect_sorted(queries.approx_daily_heavy_hitters(spark, data_dir))
    for day, name, estimate, total in result:
        assert total == exact[day].total()
        assert exact[day][name] >= 0.008 * total
        assert abs(estimate - exact[day][name]) <= 0.001 * total
    heavy_hitters = {
        (day, name)
        for day, counts in exact.items()
        for name, count in counts.items()
        if 100 * count >= counts.total()
    }
    assert heavy_hitters <= {row[:2] for row in result}


def test_count_quantiles(spark, data_dir):
    exact = daily_counts(data_dir)
    result = collect_sorted(queries.approx_count_quantiles(spark, data_dir))
    assert len(result) == 4 * len(exact)
    for day, per_mille, size, estimate in result:
        assert size == len(exact[day])
        ranks = [
            n
            for n, count in enumerate(sorted(exact[day].values()), 1)
            if count == estimate
        ]
        assert (
            min(abs(rank - size * per_mille / 1000) for rank in ranks)
            <= 1 + size / 2000
        )


def test_sampled_top_names(spark, data_dir):
    totals, sums_of_squares = Counter(), Counter()
    for item in read_news(data_dir):
        totals.update(item.names)
        sums_of_squares.update(
            {name: count**2 for name, count in Counter(item.names).items()}
        )
    # An estimate from a 10% sample has a variance of nine times the sum of squares.
    margins = {
        name: 50 + 5 * math.sqrt(9 * sum_sq) for name, sum_sq in sums_of_squares.items()
    }
    result = collect_sorted(
        queries.sampled_top_names(spark, data_dir), "rnk", "name", "estimated_mentions"
    )
    estimates = {name: estimate for _, name, estimate in result}
    assert [row[0] for row in result] == list(range(1, 11))
    assert list(estimates) == sorted(
        estimates, key=lambda name: (-estimates[name], name)
    )
    for name, total in totals.items():
        if name in estimates:
            assert abs(estimates[name] - total) <= margins[name]
        else:
            assert total <= min(estimates.values()) + margins[name]


def test_sketches_meet_error_bounds_at_high_cardinality(spark):
    row_id = col("id")
    bucket = pmod(row_id, 1000)
    frequent_name = when(bucket < 10, "one percent").when(bucket < 17, "just short")
    name = frequent_name.otherwise(row_id.cast("string"))
    mentions = spark.range(400_000).select(lit("day").alias("day"), name.alias("name"))

    [(_, heavy_hitter, estimate, _)] = collect_sorted(
        previews.find_heavy_hitters(mentions)
    )
    assert (heavy_hitter, estimate) == ("one percent", pytest.approx(4000, abs=400))

    query_names = table(spark, "name string", [("just short",), ("never",)])
    estimates = dict(
        collect_sorted(
            count_min.estimate_mentions(count_min.build_sketch(mentions), query_names)
        )
    )
    assert 2800 <= estimates["just short"] <= 2840
    assert estimates["never"] <= 40
