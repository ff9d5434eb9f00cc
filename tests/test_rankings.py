from datetime import date, timedelta

import pytest

from presstally import catalog
from presstally.operators.mentions import name_counts
from presstally.rankings import aliases, cleaned, periods
from presstally.sources.tables import read_articles, read_table
from tests.builders import collect_sorted, table
from tests.comparison import assert_matches_sql
from tests.plans import collect_plan_metric

TERMS_SCHEMA = "term string, whole_name boolean"


@pytest.fixture(scope="module")
def totals(spark, odd_dir):
    return name_counts(read_articles(spark, odd_dir), mark=None)


@pytest.mark.parametrize("size", [0, 3, cleaned.MAX_INLINE_TERMS + 1])
def test_exclude_terms_is_consistent_across_list_sizes(spark, totals, size):
    terms = [".*", "\U0001d41e Q", "Ada K", *(f"tra {index}" for index in range(size))][
        :size
    ]
    filtered = cleaned.exclude_terms(
        totals, table(spark, TERMS_SCHEMA, [(term, False) for term in terms])
    )
    expected = [
        row
        for row in collect_sorted(totals)
        if not any(term in row[0] for term in terms)
    ]
    assert collect_sorted(filtered) == expected


@pytest.mark.parametrize("name", ["daily_top_names_by_reach", "top_name_evidence"])
def test_bloom_filter_false_positives_do_not_affect_results(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr("presstally.operators.joins.FILTER_BUCKETS", 256)
    job = catalog.get_jobs()[name]
    assert_matches_sql(job(spark, odd_dir), catalog.get_job_sql(job), odd_dir)


def test_aliases_are_published_with_cycle_report(spark, odd_dir, tmp_path):
    resolved = aliases.resolve_aliases(read_table(spark, odd_dir, "name_aliases"))
    aliases.publish_aliases(resolved, str(tmp_path))
    final_names = dict(
        collect_sorted(
            spark.read.parquet(f"{tmp_path}/aliases"), "alias_name", "final_name"
        )
    )
    assert final_names["Ada K"] == final_names["Step 8"] == "Bo K"
    assert (final_names["Bo N"], final_names["Cy K"]) == ("Bo M", "Cy K")
    assert not {"Ada L", "Bo M"} & final_names.keys()
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/endless")) == [
        ("Cy K",),
        ("Cy L",),
        ("Cy M",),
    ]


def test_rolling_sums_are_pruned_to_top_k_candidates(spark):
    week = [date(2024, 3, 1) + timedelta(days=offset) for offset in range(7)]
    rows = [(week[0], "Burst", 14), *((day, "Steady", 2) for day in week)]
    rows += [(week[0], f"Rare {index}", 1) for index in range(500)]
    counts = table(spark, "day date, name string, mentions bigint", rows)
    ranking = periods.rank_rolling(counts, k=1)
    assert max(collect_plan_metric(ranking, "HashAggregate", "numOutputRows")) < 100
    last_day_rows = [row[1:] for row in collect_sorted(ranking) if row[0] == week[-1]]
    assert last_day_rows == [("Burst", 14, 1), ("Steady", 14, 1)]
