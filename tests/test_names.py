from datetime import datetime

import pytest
from pyspark.sql.functions import col

from presstally.functions.dates import day_key, iso_day, published_at, seconds_between
from presstally.functions.folding import normalize_case, normalize_whitespace
from presstally.functions.names import NAME_RULES
from presstally.operators.mentions import counts_by_rule, mentions, names_per_article
from tests.builders import collect_sorted, table

# Each case is an allnames value, then the names parsed by the strip, head, tokens and clean rules.
PARSING_CASES = [
    ("Ada,10;Alan,55;Ada,90", *[["Ada", "Alan", "Ada"]] * 4),
    ("News Category,3;category five,9", *[["category five"]] * 4),
    ("São Paulo,4;são paulo,9; Lima,12", *[["São Paulo", "são paulo", " Lima"]] * 4),
    ("Lima", *[["Lima"]] * 4),
    (None, [], [], [], []),
    ("", [""], [""], [""], []),
    ("Alan,7;", ["Alan", ""], ["Alan"], ["Alan"], ["Alan"]),
    ("Paris, Texas,45", ["Paris, Texas"], ["Paris"], ["Paris", " Texas"], ["Paris"]),
    (
        "2020,15;No 11,30",
        ["2020", "No 11"],
        ["2020", "No 11"],
        ["No 11"],
        ["2020", "No 11"],
    ),
    ("Oslo,1;;,5", ["Oslo", "", ""], ["Oslo", "", ""], ["Oslo", "", ""], ["Oslo"]),
    ("Rome,Category,8", [], [], [], ["Rome"]),
    ("Top 1,000 Club,12", ["Top 1 Club"], ["Top 1"], ["Top 1", "000 Club"], ["Top 1"]),
    (";", ["", ""], [], [], []),
    (",", [","], [""], [], []),
]


@pytest.fixture(scope="module")
def lists(spark):
    return table(spark, "allnames string", [case[:1] for case in PARSING_CASES])


def expected_mentions(label):
    rule_index = 1 + list(NAME_RULES).index(label)
    return sorted(
        (case[0], name) for case in PARSING_CASES for name in case[rule_index]
    )


@pytest.mark.parametrize("label", NAME_RULES)
def test_name_rule(lists, label):
    assert collect_sorted(
        mentions(lists, "allnames", rule=NAME_RULES[label])
    ) == expected_mentions(label)


def test_counts_by_rule_matches_individual_rules(lists):
    result = counts_by_rule(
        lists, "allnames", rules=list(NAME_RULES.values())
    ).collect()
    for label in NAME_RULES:
        actual = [
            (row.allnames, row["name"]) for row in result for _ in range(row[label])
        ]
        assert sorted(actual) == expected_mentions(label)


@pytest.mark.parametrize(
    ("mark", "names"), [("da", ["Category"]), (None, ["Ada", "Category"])]
)
def test_name_exclusion_marker_is_configurable(spark, mark, names):
    articles = table(spark, "allnames string", [("Ada,1;Category,2",)])
    for rule in NAME_RULES.values():
        assert collect_sorted(mentions(articles, rule=rule, mark=mark)) == [
            (name,) for name in names
        ]


def test_names_per_article_counts_repeats_within_an_article_only(spark):
    rows = [(1, "B,1;A,2;B,3;B,4;C,5"), (2, "B,1"), (3, ";"), (4, None)]
    result = names_per_article(table(spark, "id int, allnames string", rows), "id")
    assert collect_sorted(result) == [
        (1, "A", 1),
        (1, "B", 3),
        (1, "C", 1),
        (2, "B", 1),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_day_keys(spark, settings, ansi):
    settings(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Pacific/Apia"}
    )
    cases = [
        (None, None, None),
        ("", "", None),
        ("20111230120000", "20111230", "2011-12-30"),
        ("2020", "2020", None),
        ("20200101235959", "20200101", "2020-01-01"),
        ("20200101235960", "20200101", None),
        ("20200101240000", "20200101", None),
        ("20200102000000", "20200102", "2020-01-02"),
        ("20200102000000\n", "20200102", None),
        ("20201301001500", "20201301", None),
        ("20230229000000", "20230229", None),
    ]
    pubdate = col("pubdate")
    df = table(spark, "pubdate string", [case[:1] for case in cases])
    assert (
        collect_sorted(
            df.select(pubdate, day_key(pubdate), iso_day(published_at(pubdate)))
        )
        == cases
    )


def test_seconds_between_rounds_down_and_ignores_dst(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    start = datetime(2024, 3, 10, 1)
    end = datetime(2024, 3, 10, 4, 0, 0, 500_000)
    df = table(spark, "a timestamp_ntz, b timestamp_ntz", [(start, end), (end, start)])
    assert collect_sorted(df.select(seconds_between(col("a"), col("b")))) == [
        (-10801,),
        (10800,),
    ]


def test_normalizes_case_whitespace_and_unicode_form_but_preserves_accents(spark):
    spellings = [" ZOE\u0308\xa0\t Q ", "Zoë Q", "Zoe Q", "İΣ"]
    names = table(spark, "name string", [(name,) for name in spellings])
    normalized = collect_sorted(
        names.select(normalize_case(normalize_whitespace(col("name"))))
    )
    assert normalized == [("i\u0307ς",), ("zoe q",), ("zoë q",), ("zoë q",)]
