"""Check that the output written by the daily ranking jobs matches the rows they return."""

from itertools import groupby

import pyarrow.parquet as pq
import pytest

from presstally.plans import queries
from presstally.plans.daily import PLANS
from tests.builders import packed, read_text, collect_sorted, segment_line, write_lines


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (queries.daily_top_names, "[{},{},{},{}]"),
        (queries.daily_top_names_head, "[[{},{}],{},{}]"),
    ],
)
def test_report_has_one_line_per_ranked_name(spark, odd_dir, tmp_path, job, layout):
    rows = collect_sorted(job(spark, odd_dir, str(tmp_path / "report")))
    expected = [layout.format(day or "null", *rest) for day, *rest in rows]
    assert sorted(read_text(tmp_path / "report")) == sorted(expected)


def lists_by_day(ranking_df):
    rows = collect_sorted(ranking_df, "day", "rnk", "name", "mentions")
    return {
        day: [row[2:] for row in group]
        for day, group in groupby(rows, lambda row: row[0])
    }


def test_strict_report_has_one_ordered_list_per_day(spark, odd_dir, tmp_path):
    rankings = lists_by_day(
        queries.daily_top_names_strict(spark, odd_dir, str(tmp_path / "report"))
    )
    expected = [
        f"({day or 'null'},List({', '.join(f'({name},{count})' for name, count in name_counts)}))"
        for day, name_counts in rankings.items()
    ]
    assert sorted(read_text(tmp_path / "report")) == sorted(expected)


def test_token_job_writes_one_ordered_list_per_day(spark, odd_dir, tmp_path):
    rankings = lists_by_day(
        queries.daily_top_tokens(spark, odd_dir, str(tmp_path / "lists"))
    )
    assert dict(collect_sorted(spark.read.parquet(str(tmp_path / "lists")))) == rankings


def test_all_plans_agree_on_valid_lines_split_across_files(spark, tmp_path):
    names = [f"Name {letter}" for letter in "abcdefghijkl"]
    for size in range(1, len(names) + 1):
        write_lines(
            tmp_path / f"{size}.gkg.csv", [segment_line(allnames=packed(*names[:size]))]
        )
    expected = [
        (name, len(names) - index, index + 1) for index, name in enumerate(names[:10])
    ]
    for plan in PLANS.values():
        ranking_df = plan.rank(plan.read(spark, str(tmp_path / "*.gkg.csv")))
        assert collect_sorted(ranking_df, "name", "mentions", "rnk") == expected


def test_sort_by_count_writes_globally_sorted_files(
    spark, sample_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    num_rows = queries.sort_by_count(
        spark, sample_dir, str(tmp_path / "sorted")
    ).count()
    files = sorted((tmp_path / "sorted").glob("part-*"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["place"].to_pylist()
    ]
    assert len(files) > 1
    assert ranks == list(range(1, num_rows + 1))
