import random

import pytest
from pyspark.sql.functions import count, hll_sketch_agg, hll_sketch_estimate

from presstally.llm.line_dedup import (
    hash_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)
from presstally.workspace import materialize
from tests.llm.helpers import CONFLICTING_COLUMNS, collect_sorted, sort_rows, table

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("large", [False, True])
def test_removes_lines_by_distinct_site_count_and_keeps_all_rows(
    spark, request, with_clashing_columns, large
):
    if large:
        request.getfixturevalue("as_if_large")
    cases = [
        ((1, "Accept cookies\nOwn words\n\nFooter", "a"), "Own words\n\nFooter", 1),
        ((2, "  Accept cookies\r\n\nAccept cookies\nFooter", "b"), "\nFooter", 2),
        ((3, "Accept cookies", ""), "", 1),
        ((3, "Accept cookies", ""), "", 1),
        ((3, "Same id\nAccept cookies\n", "a"), "Same id\n", 1),
        ((None, "Footer\nAccept cookies", None), "Footer", 1),
        ((4, "accept cookies\n\n", "c"), "accept cookies\n\n", 0),
        ((5, None, "c"), None, 0),
        ((6, "", "c"), "", 0),
        *(((doc_id, "Footer", "a"), "Footer", 0) for doc_id in range(10, 70)),
    ]
    docs = with_clashing_columns(
        table(spark, [row for row, *_ in cases], SOURCE_DOCS_SCHEMA)
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert cleaned.columns == [*docs.columns, "removed_lines"]
    assert collect_sorted(cleaned) == sort_rows(
        (doc_id, text, site, *CONFLICTING_COLUMNS, removed)
        for (doc_id, _, site), text, removed in cases
    )


def test_exact_counts_correct_hll_errors_near_threshold(spark, as_if_large):
    rng = random.Random(1)
    site_counts = [*range(90, 111), 2, 900]
    rows = [
        (0, f"line {n}", f"site {s}")
        for n in site_counts
        for s in rng.sample(range(9_999), n)
    ]
    lines = materialize(hash_lines(table(spark, rows, SOURCE_DOCS_SCHEMA)))
    estimates = lines.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg("site", 6)), count("*")
    )
    assert any(
        (estimate >= 100) != (exact >= 100)
        for _, estimate, exact in estimates.collect()
    )

    boilerplate = find_boilerplate_lines(lines, min_sites=100, sketch_bits=6)
    assert sorted(row.occurrences for row in boilerplate.collect()) == [
        *range(100, 111),
        900,
    ]


def test_cleans_long_document_without_python_udfs(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    docs = table(
        spark,
        [(1, "\nShare\n".join(unique_lines), "a"), (2, "Share", "b")],
        SOURCE_DOCS_SCHEMA,
    )
    cleaned = remove_boilerplate(materialize(docs), min_sites=2, count_column=None)
    assert collect_sorted(cleaned) == [(1, "\n".join(unique_lines), "a"), (2, "", "b")]
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, [], SOURCE_DOCS_SCHEMA)).collect() == []
