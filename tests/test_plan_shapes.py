"""Regression tests for the physical plan properties that let jobs scale to a large archive."""

import re

import pytest

from presstally import catalog
from presstally.plans.daily import PLANS
from presstally.sources.tables import unpack_segment_files
from tests.plans import executed_plan

# Jobs that run as a single lazy plan, mapped to the only article columns they may read.
SINGLE_SCAN_JOBS = {
    "top_names_by_rule": {"pubdate", "allnames"},
    "name_rule_disagreements": {"allnames"},
    "cleaning_funnel": {"pubdate", "allnames"},
    "coverage_gaps": {"pubdate"},
    "top_names_by_period": {"pubdate", "allnames"},
    "rolling_week_top_names": {"pubdate", "allnames"},
    "daily_top_names_local_time": {"pubdate", "allnames"},
    "top_names_per_source": {"sourcecommonname", "allnames"},
    "daily_top_names_per_country": {"pubdate", "v2locations", "allnames"},
    "daily_top_entities": {
        "pubdate",
        "v2persons",
        "v2organizations",
        "v2themes",
        "v2locations",
    },
    "top_name_tone": {"pubdate", "v2tone", "allnames"},
    "top_ten_movers": {"pubdate", "allnames"},
    "trending_names": {"pubdate", "allnames"},
    "daily_concentration": {"pubdate", "allnames"},
    "nearby_name_pairs": {"allnames"},
    "approx_daily_heavy_hitters": {"pubdate", "allnames"},
}


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


def scanned_fields(plan):
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


@pytest.mark.parametrize("name", PLANS)
def test_daily_plan_has_one_scan_and_two_shuffles_with_map_side_reduction(
    spark, sample_dir, name
):
    daily = PLANS[name]
    plan = executed_plan(
        daily.rank(daily.read(spark, unpack_segment_files(spark, sample_dir)))
    )
    assert scanned_fields(plan) == [
        {"value"} if name == "strict" else {"pubdate", "allnames"}
    ]
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert "Python" not in plan


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_archive_is_scanned_once_with_column_pruning(spark, sample_dir, name):
    plan = executed_plan(catalog.get_jobs()[name](spark, sample_dir))
    assert scanned_fields(plan) == [SINGLE_SCAN_JOBS[name]]
    assert not re.search("Python|Cartesian|NestedLoop", plan)
