import pytest

from presstally import catalog, cli
from tests.builders import read_text, collect_sorted, segment_line, write_lines


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def segments(tmp_path):
    name_lists = ["Paris, Texas,45;Ada,1;", "Ada,7;2020,9;A Category,3"]
    lines = [
        segment_line(gkgrecordid=i, allnames=names)
        for i, names in enumerate(name_lists)
    ]
    write_lines(
        tmp_path / "in" / "20240301.gkg.csv",
        [*lines, segment_line(24, allnames="Cut,1")],
    )
    write_lines(
        tmp_path / "in" / "20240302.gkg.csv.tmp",
        [segment_line(allnames="Unfinished,1")],
    )
    return tmp_path / "in" / "*.gkg.csv"


@pytest.mark.parametrize(
    ("options", "report"),
    [
        (
            [],
            [
                "[20240301,,1,2]",
                "[20240301,2020,1,2]",
                "[20240301,Ada,2,1]",
                "[20240301,Cut,1,2]",
                "[20240301,Paris, Texas,1,2]",
            ],
        ),
        (["--plan", "head", "--length", "1"], ["[[20240301,Ada],2,1]"]),
        (
            ["--plan", "tokens"],
            ["(2024-03-01,List((Ada,2), ( Texas,1), (Cut,1), (Paris,1)))"],
        ),
        (["--plan", "strict"], ["(20240301,List((Ada,2), (2020,1), (Paris,1)))"]),
        (
            [
                "--name-rule",
                "clean",
                "--ties",
                "cut",
                "--length",
                "2",
                "--exclude",
                "Ada",
            ],
            ["[20240301,2020,1,1]", "[20240301,A Category,1,2]"],
        ),
    ],
)
def test_rank(run, segments, tmp_path, options, report):
    run("rank", segments, tmp_path / "report", *options)
    assert sorted(read_text(tmp_path / "report")) == report


def test_check_load_and_rank_table_end_to_end(run, segments, tmp_path):
    run("check", segments, tmp_path / "accepted", tmp_path / "quarantine")
    run("load", tmp_path / "accepted", tmp_path / "table")
    run("rank-table", tmp_path / "table", tmp_path / "report", "--plan", "strict")
    assert read_text(tmp_path / "report") == [
        "(20240301,List((Ada,2), (2020,1), (Paris,1)))"
    ]


def test_rank_table_uses_date_parsing_of_selected_plan(run, tmp_path):
    lines = [segment_line(), segment_line(pubdate="2024"), segment_line(pubdate=None)]
    write_lines(tmp_path / "a.gkg.csv", lines)
    run("load", tmp_path / "a.gkg.csv", tmp_path / "table")
    run("rank-table", tmp_path / "table", tmp_path / "report", "--plan", "tokens")
    assert read_text(tmp_path / "report") == ["(2024-03-01,List((A,1)))"]


def test_compact_merge_and_watch(run, segments, tmp_path, capsys):
    run("compact", segments, tmp_path / "compacted")
    assert len(read_text(tmp_path / "compacted" / "file_day=20240301")) == 3
    run("merge", segments, tmp_path / "records")
    assert "|inserted|    2|" in capsys.readouterr().out
    run("rank-table", tmp_path / "records", tmp_path / "report", "--length", "1")
    assert read_text(tmp_path / "report") == ["[20240301,Ada,2,1]"]
    run("watch", "daily-leaders", segments.parent, tmp_path / "state")
    stdout = capsys.readouterr().out
    assert "Paris" in stdout and "Unfinished" not in stdout


def test_list_and_run_catalog_job(spark, run, odd_dir, tmp_path, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.get_jobs())
    result_dir = tmp_path / "result"
    report_dir = tmp_path / "report"
    run(
        "run",
        "daily_top_names",
        odd_dir,
        "--result",
        result_dir,
        "--output",
        report_dir,
    )
    assert (
        len(collect_sorted(spark.read.parquet(str(result_dir))))
        == len(read_text(report_dir))
        > 0
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job", "data"],
        ["run", "field_profile", "data", "--output", "x"],
        ["rank", "in", "out", "--style", "lists"],
        ["rank", "in", "out", "--length", "0"],
        ["watch", "alerts", "in", "state"],
    ],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit):
        run(*arguments)
