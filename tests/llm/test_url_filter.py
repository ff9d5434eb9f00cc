import random

import pytest

from presstally.llm.url_filter import UrlFeatures, UrlRule, fit_url_model, classify_urls
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    collect_sorted,
    random_sentence,
    sort_rows,
    table,
)

PAGES_SCHEMA = "page_id long, url string"
EXAMPLES_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def allow_all(spark):
    return fit_url_model(table(spark, [("http://a.example/", None)], EXAMPLES_SCHEMA))


def random_url(rng: random.Random, blocked: bool) -> str:
    """Generate a synthetic URL. "casino" indicates spam in the host, but not in the path."""
    name, page = (random_sentence(rng, 1)[:-1] for _ in range(2))
    if not blocked:
        return (
            f"https://{name}.example/{rng.choice(['news', 'casino', 'sport'])}/{page}"
        )
    return rng.choice(
        [
            f"http://{name}casino.example/news/{page}",
            f"http://{name}.example/cheap-pills/{page}",
        ]
    )


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    rng = random.Random(1)
    examples = [(random_url(rng, i % 4 == 0), i % 4 == 0) for i in range(600)]
    model = fit_url_model(
        table(spark, examples[:300], EXAMPLES_SCHEMA), UrlFeatures(width=2**14)
    )
    holdout = [*examples[300:], ("http://" + "casino" * 100_000, True)]
    predictions = classify_urls(table(spark, holdout, EXAMPLES_SCHEMA), model).collect()
    assert sum(
        (row.verdict == "block") == row.blocked for row in predictions
    ) >= 0.98 * len(holdout)
    assert all(row.rule is None and 0 <= row.block_score <= 1 for row in predictions)

    overridden_df = classify_urls(
        table(spark, holdout[:-1], EXAMPLES_SCHEMA),
        model,
        [UrlRule("allow", "example")],
    )
    assert collect_sorted(overridden_df.select("verdict").distinct()) == [("allow",)]


def test_longest_matching_rule_takes_precedence(
    spark, allow_all, with_clashing_columns
):
    rules = [UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/")]
    cases = [
        (
            "HTTP://M.Example.ORG/es/A?x=/#y",
            "m.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/es/", "example.org", "/es/", "example.org/es/", "block"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("a#b://É.Org/x://y\n/z#c", "É.org", "/x://y\n/z", "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(
        spark,
        [(None, url, "stale") for url, *_ in cases],
        PAGES_SCHEMA + ", host string",
    )
    assert collect_sorted(
        classify_urls(with_clashing_columns(pages_df), allow_all, rules)
    ) == sort_rows(
        (None, url, host, *CONFLICTING_COLUMNS, *rest, 0.0)
        for url, host, *rest in cases
    )


def test_single_class_model_always_predicts_that_class(spark, allow_all):
    block_all = fit_url_model(table(spark, [(None, True)], EXAMPLES_SCHEMA))
    assert (
        classify_urls(table(spark, [(1, "x://y")], PAGES_SCHEMA), block_all)
        .first()
        .verdict
        == "block"
    )
    assert classify_urls(table(spark, [], PAGES_SCHEMA), allow_all).collect() == []
