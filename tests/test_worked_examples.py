"""Test against hand-computed results for a few articles, independently of the jobs' SQL."""

from datetime import date, datetime
from math import log, log2, sqrt

import pytest

from presstally.functions.names import CLEAN, STRIP
from presstally.operators.mentions import counts_by_date
from presstally.operators.ranking import top_with_ties
from presstally.quality import feed, lateness, names
from presstally.rankings import coverage, facets, periods, register
from presstally.sources.tables import TABLE_SCHEMAS
from presstally.trends import leads, movement, summaries
from tests.builders import archive, article, collect_sorted, table
from tests.comparison import assert_same_rows

FRIDAY, SATURDAY, SUNDAY, MONDAY = (date(2024, 3, day) for day in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def news(spark):
    """Return sample articles with known daily mention counts.

    Friday: Ada 3, Bo 2, Cy 1. Saturday: Bo 3, Ada 1. Monday: Cy 1.
    """

    def make_fields(source, url, tone, **fields):
        return {
            "sourcecommonname": source,
            "documentidentifier": url,
            "v2tone": tone,
        } | fields

    late_ts = datetime(2024, 3, 2, 5)
    foreign_fields = {
        "translationinfo": "srclc:fra;eng:x",
        "v2locations": "1#A#XA#;1#B#XA#;1#C#XB#",
    }
    rows = [
        article(
            "Ada",
            "Ada",
            "Bo",
            **make_fields("north", "n1", "2", themes="LAW;", loaded_at=late_ts),
        ),
        article(
            "Ada",
            "Bo",
            "Cy",
            **make_fields("south", "s1", "-1", themes="LAW;ART;", **foreign_fields),
        ),
        article("Bo", "Bo", day=2, **make_fields("north", "n2", "4")),
        article(
            "Ada",
            "Bo",
            day=2,
            **make_fields("north", "n3", None, pubdate="20240302200000"),
        ),
        article("Cy", day=4, **make_fields("south", "s2", "0", v2persons="Cy,1;Cy,9")),
    ]
    return archive(spark, rows)


def check(df, *expected):
    assert_same_rows(collect_sorted(df), expected)


def test_movement(news):
    counts_df = counts_by_date(news)
    check(
        movement.find_movers(top_with_ties(counts_df, ["day"])).filter(
            "day > '2024-03-01'"
        ),
        (SATURDAY, "Ada", 2, 1, "down"),
        (SATURDAY, "Bo", 1, 2, "up"),
        (SATURDAY, "Cy", None, 3, "left"),
        (MONDAY, "Cy", 1, None, "entered"),
    )
    check(
        movement.find_streaks(top_with_ties(counts_df, ["day"])).filter(
            "name != 'Ada'"
        ),
        ("Bo", FRIDAY, SATURDAY, 2, 1, 5),
        ("Cy", FRIDAY, FRIDAY, 1, 3, 1),
        ("Cy", MONDAY, MONDAY, 1, 1, 1),
    )
    check(
        movement.rank_trending(counts_df, k=1).select("name", "score"),
        ("Ada", 3.0),
        ("Bo", 3 / (2 / 7 + 1)),
        ("Cy", 1 / (1 / 7 + 1)),
    )
    check(
        movement.rank_distinctive(counts_df, k=1).select("name", "score"),
        ("Ada", 3 * log(3 / 2)),
        ("Bo", 3 * log(3 / 2)),
        ("Cy", log(3 / 2)),
    )


def test_summaries(spark, news):
    first_seen = datetime(2024, 3, 1, 12)
    last_seen = datetime(2024, 3, 2, 20)
    check(
        summaries.summarize_names(news).filter("name = 'Bo'"),
        ("Bo", first_seen, last_seen, "north", 5, 2, SATURDAY, 3),
    )
    check(
        summaries.summarize_days(counts_by_date(news)),
        (FRIDAY, 6, 3, 3, 1.0, 1 / 2 + log2(3) / 3 + log2(6) / 6),
        (SATURDAY, 4, 2, 0, 1.0, 3 / 4 * log2(4 / 3) + 1 / 2),
        (MONDAY, 1, 1, 0, 1.0, 0.0),
    )
    watchlists_df = table(
        spark, TABLE_SCHEMAS["watchlists"], [(1, 1, "Cy", FRIDAY, SUNDAY, None)]
    )
    series_df = summaries.build_watch_series(counts_by_date(news), watchlists_df)
    check(
        series_df.select("day", "mentions", "rnk", "share"),
        (FRIDAY, 1, 3, 1 / 6),
        (SATURDAY, 0, None, 0.0),
        (SUNDAY, 0, None, None),
    )


def test_lead_times(spark):
    publish_times = {
        "Breaking": {"a": "0100", "b": "0100", "c": "0103"},
        "Next": {"a": "0202", "b": "0201", "c": "0203", None: "0200"},
        "Too small": {"a": "0200", "b": "0209"},
        "Old": {"d": "0123", "a": "0200", "b": "0201", "c": "0202"},
    }
    rows = [
        article(name, sourcecommonname=source, pubdate=f"202403{day_hour}0000")
        for name, times_by_source in publish_times.items()
        for source, day_hour in times_by_source.items()
    ]
    lead_times_df = leads.measure_lead_times(archive(spark, rows * 2))
    check(lead_times_df, ("a", 2, 1, 1_800.0), ("b", 2, 2, 0.0), ("c", 2, 0, 9_000.0))


def test_entity_linking(spark, news):
    entity_rows = [
        (1, "Ada", None, None, None),
        (2, "Ada", None, None, None),
        (3, "Bo Orn", ["Bo"], [], ["LAW"]),
        (4, "Bo Vel", ["Bo"], ["Cy", "Bo"], []),
    ]
    check(
        register.link_entities(
            news, table(spark, TABLE_SCHEMAS["referents"], entity_rows)
        ),
        ("Ada", 1, "name", 4),
        ("Bo", 3, "context", 1),
        ("Bo", 4, "context", 1),
        ("Bo", None, "open", 3),
        ("Cy", None, "unknown", 2),
    )


def test_feed_quality_metrics(spark, news):
    check(
        feed.profile_fields(news).filter("field_name = 'themes'"),
        ("themes", 7, 3, 0, 2, 12, 8),
    )
    dirty_df = archive(
        spark, [article(allnames="A,1;;A Category,2;A,3;"), article(allnames=None)]
    )
    check(feed.compute_cleaning_funnel(dirty_df), ("20240301", 2, 1, 5, 2, 1, 2, 1))
    check(
        feed.find_gaps(news).select("slots"), (24 * 4 - 1,), (8 * 4 - 1,), (40 * 4 - 1,)
    )


def test_lateness(news):
    convergence_df = lateness.measure_ranking_convergence(
        news, waits=(2, 6), k=2
    ).filter("day = '2024-03-01'")
    check(convergence_df, (FRIDAY, 2, 0.5, 2, 2, 2), (FRIDAY, 6, 1.0, 2, 2, 2))


def test_name_quality_checks(spark, news):
    diff_df = names.compare_rules(
        archive(spark, [article("Paris, Texas", "Ada")]), [STRIP, CLEAN]
    )
    check(diff_df, ("Paris, Texas", 1, 0), ("Paris", 0, 1))
    check(
        names.find_boilerplate(news, min_rows=2),
        ("north", "Bo", 3, 3, 1),
        ("south", "Cy", 2, 2, 0),
    )
    totals = [("Marsh", 9), ("March", 2), ("Mars", 1), ("Marhs", 1)]
    check(
        names.find_spelling_variants(
            table(spark, "name string, mentions long", totals), 4
        ),
        ("Marsh", "March", 9, 2),
        ("Marsh", "Mars", 9, 1),
        ("Marhs", "Mars", 1, 1),
    )


def test_facets(news):
    check(
        facets.rank_by_source(news, 1),
        ("north", "Bo", 4, 4 / 7, 1),
        ("south", "Cy", 2, 0.5, 1),
    )
    check(facets.rank_by_theme(news, 1), ("LAW", "Ada", 3, 1), ("ART", "Ada", 1, 1))
    check(
        facets.rank_by_country(news, 1).drop("day"),
        ("XA", "Ada", 1, 1),
        ("XB", "Ada", 1, 1),
    )
    french_df = facets.rank_by_language(news, 1).filter("source_language = 'fra'")
    check(french_df, ("20240301", "fra", "Ada", 1, 1))
    persons_df = facets.rank_tagged_lists(news).filter("kind = 'person'")
    check(persons_df, ("person", "20240304", "Cy", 2, 1))


def test_periods(news):
    counts_df = counts_by_date(news)
    check(
        periods.rank_periods(counts_df, ["week", "month"], 1),
        ("week", date(2024, 2, 26), "Bo", 5, 1),
        ("week", MONDAY, "Cy", 1, 1),
        ("month", FRIDAY, "Bo", 5, 1),
    )
    check(
        periods.rank_rolling(counts_df, days=2, k=1).selectExpr(
            "day(day)", "name", "mentions"
        ),
        *[(1, "Ada", 3), (2, "Bo", 5), (3, "Bo", 3), (4, "Cy", 1), (5, "Cy", 1)],
    )
    local_days_df = periods.rank_local_days(news, ["Asia/Kolkata"], 1)
    check(
        local_days_df.selectExpr("day(day)", "name", "mentions"),
        *[(1, "Ada", 3), (2, "Bo", 2), (3, "Ada", 1), (3, "Bo", 1), (4, "Cy", 1)],
    )


def test_coverage(news):
    friday_filter = "day = '20240301'"
    check(
        coverage.rank_by_reach(news, 1).filter(friday_filter),
        ("20240301", "Ada", 2, 2, 3, 1),
    )
    check(
        coverage.rank_with_tone(news, 1).drop("day"),
        ("Ada", 3, 1, 2, 0.5, 1),
        ("Bo", 3, 1, 1, 4.0, 0),
        ("Cy", 1, 1, 1, 0.0, 0),
    )
    top_documents_df = (
        coverage.find_top_documents(news, 1).filter(friday_filter).drop("day")
    )
    check(top_documents_df, ("Ada", "n1", 2, 1), ("Ada", "s1", 1, 2))
