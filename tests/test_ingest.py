from datetime import date, datetime

from presstally.catalog import get_job_sql
from presstally.ingest import counts, loading, queries, records, restatement, validation
from presstally.operators.mentions import with_day_key
from presstally.plans.daily import STRICT_PLAN
from presstally.sources.tables import read_articles
from tests.builders import (
    archive,
    article,
    read_text,
    collect_sorted,
    segment_line,
    table,
    write_lines,
)
from tests.comparison import assert_matches_sql
from tests.plans import shuffled_rows, watch_writes
from tests.stops import stop_before_commit


def downloads(spark, lines_by_file):
    rows = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    return table(spark, "file_name string, line_no bigint, line_text string", rows)


def test_reload_overwrites_table(spark, tmp_path):
    path = tmp_path / "table"
    write_lines(tmp_path / "a.gkg.csv", [segment_line(pubdate="20240101000000")])
    write_lines(tmp_path / "b.gkg.csv", [segment_line(), segment_line(pubdate="2024")])
    loading.load_segments(spark, str(tmp_path / "a.gkg.csv"), str(path))
    loaded_df = loading.load_segments(spark, str(tmp_path / "b.gkg.csv"), str(path))
    assert collect_sorted(loaded_df, "published_at") == [
        (None,),
        (datetime(2024, 3, 1, 12),),
    ]
    assert (path / "published_on=2024-03-01").is_dir()


def test_export_ranking_matches_archive_ranking(spark, sample_dir, tmp_path):
    articles_df = read_articles(spark, sample_dir)
    path = str(tmp_path / "export")
    loading.export_archive(archive(spark, [article("Stale", day=30)]), path)
    loading.export_archive(articles_df, path)
    export_ranking_df = STRICT_PLAN.rank(STRICT_PLAN.read(spark, f"{path}/load_day=*"))
    assert collect_sorted(export_ranking_df) == collect_sorted(
        STRICT_PLAN.rank(with_day_key(articles_df))
    )


def test_compaction_overwrites_only_partitions_in_input(spark, tmp_path):
    first_day = {"20240301.1.gkg.csv": ["", ' "a\t', "b"], "20240301.2.gkg.csv": ["b"]}
    both_days = first_day | {
        "20240302.1.gkg.csv": ["c"],
        "20240301.3.gkg.csv.tmp": ["d"],
    }
    loading.compact_downloads(downloads(spark, both_days), str(tmp_path))
    summary_df = loading.compact_downloads(downloads(spark, first_day), str(tmp_path))
    assert collect_sorted(summary_df) == [("20240301", 2, 4, 10)]
    assert sorted(read_text(tmp_path / "file_day=20240301")) == ["", ' "a\t', "b", "b"]
    assert read_text(tmp_path / "file_day=20240302") == ["c"]


def test_accepted_and_quarantined_lines_are_written_unchanged(spark, tmp_path):
    valid_line = segment_line(
        allnames=' A "B" ,1', sourcecollectionidentifier="-2147483648"
    )
    invalid_lines = {
        "blank": "",
        "collection": segment_line(sourcecollectionidentifier=" 1", allnames='"A"'),
        "date": segment_line(pubdate="20240230000000", sourcecollectionidentifier="x"),
        "quote": segment_line(gkgrecordid='"1'),
        "width": segment_line(28, pubdate=""),
    }
    lines_df = downloads(
        spark,
        {
            "a.gkg.csv": [valid_line, *invalid_lines.values(), valid_line],
            "b.tmp": [valid_line, ""],
        },
    )
    rejected_df = validation.write_accepted_and_quarantined(
        lines_df, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert collect_sorted(rejected_df, "reason", "line_text") == list(
        invalid_lines.items()
    )
    assert read_text(tmp_path / "good") == [valid_line, valid_line]


def test_upsert_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    def open_table():
        return records.record_table(spark, str(tmp_path))

    initial_rows = [
        article("Old", gkgrecordid=f"2024030{day}-1", themes="LAW") for day in (1, 2)
    ]
    records.bootstrap_from_archive(open_table(), archive(spark, initial_rows))
    rows_before = collect_sorted(open_table().read())
    unaffected_files = open_table().read(["20240302"]).inputFiles()
    revisions = [
        segment_line(gkgrecordid="20240301-1", allnames=names)
        for names in ("A,1", "B,1")
    ]
    lines_df = downloads(
        spark, {"a.gkg.csv": [*revisions, segment_line(gkgrecordid="new")]}
    )

    with stop_before_commit("merge-1"):
        records.upsert_lines(open_table(), lines_df)
    assert collect_sorted(open_table().read()) == rows_before

    outcomes_df = records.upsert_lines(open_table(), lines_df)
    assert collect_sorted(outcomes_df) == [
        ("20240301-1", "replaced"),
        ("new", "inserted"),
    ]
    assert collect_sorted(open_table().read(), "gkgrecordid", "allnames", "themes") == [
        ("20240301-1", "B,1", None),
        ("20240302-1", "Old,0", "LAW"),
        ("new", "A,1", None),
    ]
    assert open_table().read(["20240302"]).inputFiles() == unaffected_files

    merged_rows = collect_sorted(open_table().read())
    records.upsert_lines(open_table(), lines_df)
    assert collect_sorted(open_table().read()) == merged_rows


def test_upsert_of_undated_id_rewrites_only_one_file(spark, tmp_path):
    record_table = records.record_table(spark, str(tmp_path))
    undated_id_rows = [article("Old", gkgrecordid=f"stray-{i}") for i in range(12)]
    records.bootstrap_from_archive(record_table, archive(spark, undated_id_rows))
    files_before = set(record_table.read().inputFiles())

    lines_df = downloads(spark, {"a.gkg.csv": [segment_line(gkgrecordid="stray-7")]})
    assert collect_sorted(records.upsert_lines(record_table, lines_df)) == [
        ("stray-7", "replaced")
    ]
    assert collect_sorted(record_table.read(), "allnames") == [("A,1",)] + 11 * [
        ("Old,0",)
    ]
    assert (
        len(files_before) > 8
        and len(files_before - set(record_table.read().inputFiles())) == 1
    )


def test_weekly_loads_resume_after_failure_without_double_counting(spark, tmp_path):
    def open_table():
        return counts.weekly_count_table(spark, str(tmp_path))

    load_times = [
        datetime(2024, 3, 3, 23, 59, 59),
        datetime(2024, 3, 4),
        datetime(2024, 3, 20),
    ]
    articles_df = archive(
        spark, [article("Ada", loaded_at=load_time) for load_time in load_times]
    )

    with stop_before_commit("2024-03-04"):
        counts.apply_weekly_loads(open_table(), articles_df)
    assert collect_sorted(open_table().read()) == [
        ("20240301", "Ada", 1, load_times[0])
    ]

    assert counts.apply_weekly_loads(
        open_table(), articles_df, until=date(2024, 3, 24)
    ) == ["2024-03-04"]
    assert counts.apply_weekly_loads(
        open_table(), articles_df, until=date(2024, 3, 25)
    ) == ["2024-03-18"]
    assert counts.apply_weekly_loads(open_table(), articles_df) == []
    assert collect_sorted(open_table().read()) == [
        ("20240301", "Ada", 3, load_times[2])
    ]


def test_later_runs_complete_partially_loaded_week(spark, sample_dir, tmp_path):
    def run_loads(df):
        return counts.apply_weekly_loads(
            counts.weekly_count_table(spark, str(tmp_path)), df
        )

    articles_df = read_articles(spark, sample_dir)
    run_loads(articles_df.filter("loaded_at < timestamp_ntz '2024-03-13'"))
    assert run_loads(articles_df.filter("loaded_at < timestamp_ntz '2024-03-15'")) == [
        "2024-03-11"
    ]
    with stop_before_commit("2024-03-11"):
        run_loads(articles_df)
    run_loads(articles_df)
    count_table = counts.weekly_count_table(spark, str(tmp_path))
    assert_matches_sql(
        count_table.read(), get_job_sql(queries.incremental_daily_counts), sample_dir
    )
    assert run_loads(articles_df) == []
    assert (
        counts.weekly_count_table(spark, str(tmp_path)).batches == count_table.batches
    )


def test_restatement_rewrites_only_partitions_with_late_articles(spark, tmp_path):
    report_dir = tmp_path / "report"
    late_article = article("Bo", "Bo", day=1, loaded_at=datetime(2024, 3, 2, 2))
    articles_df = archive(
        spark, [article("Ada", day=1), article("Ada", day=2), late_article]
    )
    split_counts = restatement.count_on_time_and_late(articles_df)
    restatement.publish_initial_report(split_counts, str(report_dir), k=1)
    unaffected_files = sorted((report_dir / "day=2024-03-02").iterdir())

    assert collect_sorted(
        restatement.restate_report(split_counts, str(report_dir), k=1)
    ) == [
        (date(2024, 3, 1), "Ada", 1, 1, None, None),
        (date(2024, 3, 1), "Bo", None, None, 2, 1),
        (date(2024, 3, 2), "Ada", 1, 1, 1, 1),
    ]
    assert sorted((report_dir / "day=2024-03-02").iterdir()) == unaffected_files
    assert restatement.read_report(spark, str(report_dir)).count() == 2


def test_bootstrap_shuffles_records_once_and_upsert_does_not_reshuffle(
    spark, as_if_large, tmp_path
):
    ids = [f"20240301120000-{i:03d}" for i in range(300)]
    record_table = records.record_table(spark, str(tmp_path / "records"))
    articles_df = archive(
        spark, [article("Old", gkgrecordid=record_id) for record_id in [*ids, ids[1]]]
    )
    with watch_writes(shuffled_rows) as shuffle_row_counts:
        records.bootstrap_from_archive(record_table, articles_df)
    assert shuffle_row_counts[-1] < 310

    line = segment_line(gkgrecordid=ids[0], allnames="New,0")
    with watch_writes(shuffled_rows) as shuffle_row_counts:
        records.upsert_lines(record_table, downloads(spark, {"a.gkg.csv": [line]}))
    assert sum(shuffle_row_counts) < 20
    expected = [(ids[0], "New,0"), *((record_id, "Old,0") for record_id in ids[1:])]
    assert collect_sorted(record_table.read(), "gkgrecordid", "allnames") == expected
