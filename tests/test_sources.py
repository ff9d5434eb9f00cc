import gzip
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from presstally.sources import reports
from presstally.sources.day_tables import (
    OverwriteMode,
    read_day_partition,
    write_day_table,
)
from presstally.sources.downloads import read_downloads
from presstally.sources.schema import ARTICLE_SCHEMA, conform_to_schema
from presstally.sources.segments import read_lines, read_segments, parse_strict_records
from tests.builders import read_text, collect_sorted, segment_line, table, write_lines

NO_ROW = "no row"

# Each case holds the overrides for a synthetic line, then the expected allnames value for a
# lenient read, a read with quoting disabled, and a strict parse.
MALFORMED_LINE_CASES = [
    ({}, "A,1", "A,1", "A,1"),
    ({"allnames": ""}, None, None, None),
    ({"width": 24}, "A,1", "A,1", NO_ROW),
    ({"width": 10}, None, None, NO_ROW),
    ({"width": 28}, "A,1", "A,1", NO_ROW),
    ({"width": 0}, NO_ROW, NO_ROW, NO_ROW),
    ({"sourcecollectionidentifier": "x"}, "A,1", "A,1", "A,1"),
    ({"quotations": '"he said'}, None, "A,1", "A,1"),
    # A later quote closes an open one, merging the fields in between and shifting the rest left.
    (
        {"quotations": '"he said', "allnames": 'A "B",1', "amounts": "5"},
        "5",
        'A "B",1',
        'A "B",1',
    ),
    ({"allnames": '"Q,1"'}, "Q,1", '"Q,1"', '"Q,1"'),
    ({"allnames": r'"\"A\\ \B,1"'}, r'"A\ \B,1', r'"\"A\\ \B,1"', r'"\"A\\ \B,1"'),
    ({"allnames": '"A "B" C,1"'}, '"A "B" C,1"', '"A "B" C,1"', '"A "B" C,1"'),
    ({"allnames": " A\\,1 "}, " A\\,1 ", " A\\,1 ", " A\\,1 "),
]


def test_malformed_lines_in_each_parse_mode(spark, tmp_path):
    lines = [
        segment_line(gkgrecordid=index, **case[0])
        for index, case in enumerate(MALFORMED_LINE_CASES)
    ]
    write_lines(tmp_path / "a.gkg.csv", lines)
    pattern = str(tmp_path / "*.gkg.csv")
    parsed_dfs = [
        read_segments(spark, pattern),
        read_segments(spark, pattern, quoting=False),
        parse_strict_records(read_lines(spark, pattern)),
    ]
    for mode_index, df in enumerate(parsed_dfs, 1):
        outcomes = enumerate(case[mode_index] for case in MALFORMED_LINE_CASES)
        expected = {str(index): names for index, names in outcomes if names != NO_ROW}
        assert dict(collect_sorted(df, "gkgrecordid", "allnames")) == expected
        assert {row.gkgrecordid: row.allnames for row in df.collect()} == expected


def test_invalid_timestamp_does_not_affect_other_fields(spark, tmp_path):
    dates = ["20240229235959", "20240230000000", "+120240101000000", "2024", ""]
    write_lines(tmp_path / "a.gkg.csv", [segment_line(pubdate=date) for date in dates])
    records_df = read_segments(spark, str(tmp_path), parse_time=True)
    expected = [None] * 4 + [datetime(2024, 2, 29, 23, 59, 59)]
    assert collect_sorted(records_df, "pubdate", "allnames") == [
        (ts, "A,1") for ts in expected
    ]


def test_glob_matches_consistently_in_flat_and_nested_directories(spark, tmp_path):
    input_dir = tmp_path / "day=1"
    for name in ("a.gkg.csv", "b.gkg.csv.tmp", "_c.gkg.csv"):
        write_lines(input_dir / name, [name])
    assert collect_sorted(read_lines(spark, f"{input_dir}/*.gkg.csv")) == [
        ("a.gkg.csv",)
    ]
    for name in ("bundle.gkg.csv/part", "other/d.gkg.csv"):
        write_lines(input_dir / name, [name])
    actual = collect_sorted(read_lines(spark, f"{input_dir}/*.gkg.csv"))
    assert actual == [("a.gkg.csv",), ("bundle.gkg.csv/part",)]


def test_reads_gzipped_segments(spark, tmp_path):
    (tmp_path / "a.gkg.csv.gz").write_bytes(
        gzip.compress(f"{segment_line()}\n".encode())
    )
    assert collect_sorted(read_segments(spark, str(tmp_path / "*.gz")), "allnames") == [
        ("A,1",)
    ]


@pytest.mark.parametrize("read", [read_segments, read_lines, read_downloads])
def test_read_raises_when_no_files_match(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path))
    write_lines(tmp_path / "a.gkg.csv.tmp", [segment_line()])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "*.gkg.csv"))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "long": [f"line {n}" * (n % 3) for n in range(200)],
        "a b+c%20": ["x", ""],
        "z": ["y"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert collect_sorted(read_downloads(spark, str(tmp_path))) == sorted(expected)


@pytest.mark.parametrize(
    ("style", "lines"),
    [
        ("rows", ["[20200101,Ada L,2,1]", "[20200101,Alan T,1,2]", "[null,100%s,7,1]"]),
        (
            "keyed-rows",
            ["[[20200101,Ada L],2,1]", "[[20200101,Alan T],1,2]", "[[null,100%s],7,1]"],
        ),
        ("lists", ["(20200101,List((Ada L,2), (Alan T,1)))", "(null,List((100%s,7)))"]),
    ],
)
def test_report_styles(spark, tmp_path, style, lines):
    rows = [
        ("20200101", "Alan T", 1, 2),
        ("20200101", "Ada L", 2, 1),
        (None, "100%s", 7, 1),
    ]
    ranking_df = table(
        spark, "day string, name string, mentions bigint, rnk bigint", rows
    )
    reports.write_report(ranking_df, str(tmp_path / "report"), style)
    assert sorted(read_text(tmp_path / "report")) == lines
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        reports.write_report(ranking_df, str(tmp_path / "report"), style)


def test_day_table_preserves_malformed_day_keys_and_supports_overwrite(spark, tmp_path):
    rows = [
        (None, 1),
        ("", 2),
        ("00010101", 3),
        ("20240229", 4),
        ("20240230", 5),
        ("a/b=é", 6),
    ]
    path = str(tmp_path / "days")
    write_day_table(
        table(spark, "day string, n int", [("20230101", 0)]), path, OverwriteMode.FAILS
    )
    days_df = table(spark, "day string, n int", rows)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_day_table(days_df, path, OverwriteMode.FAILS)
    assert (
        collect_sorted(write_day_table(days_df, path, OverwriteMode.REPLACES_TABLE))
        == rows
    )
    partitions = sorted(
        directory.name for directory in (tmp_path / "days").glob("day_folder=*")
    )
    assert partitions == [
        "day_folder=20240229",
        "day_folder=20240230",
        "day_folder=undated",
    ]
    for row in rows:
        assert collect_sorted(read_day_partition(spark, path, row[0])) == [row]


def test_overwrite_rejects_path_with_unrelated_data(spark, tmp_path):
    write_lines(tmp_path / "notes.txt", ["keep me"])
    days_df = table(spark, "day string", [("20240101",)])
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_day_table(days_df, str(path), OverwriteMode.REPLACES_TABLE)
    assert (tmp_path / "notes.txt").read_text() == "keep me\n"


def test_conform_resolves_columns_by_name_and_is_idempotent(spark):
    schema = (
        "Surplus int, AllNames string, SOURCECOLLECTIONIDENTIFIER bigint, DATE string"
    )
    df = conform_to_schema(table(spark, schema, [(0, " A,1", 3, "")]))
    assert df.schema.simpleString() == ARTICLE_SCHEMA.simpleString()
    non_null = {
        name: value for name, value in df.first().asDict().items() if value is not None
    }
    assert non_null == {
        "pubdate": "",
        "sourcecollectionidentifier": 3,
        "allnames": " A,1",
    }
    assert conform_to_schema(df).collect() == df.collect()


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("allnames string", "lacks pubdate"),
        ("pubdate string", "lacks allnames"),
        ("pubdate string, allnames array<string>", "must be string"),
        (
            "pubdate string, allnames string, sourcecollectionidentifier string",
            "must be int",
        ),
        (
            "pubdate string, allnames string, sourcecollectionidentifier double",
            "must be int",
        ),
        ("pubdate string, allnames string, date string", "both stand for pubdate"),
    ],
)
def test_conform_rejects_incompatible_schema(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        conform_to_schema(table(spark, schema, []))


def test_conform_raises_on_integer_overflow(spark, settings):
    settings({"spark.sql.ansi.enabled": "false"})
    schema = "pubdate string, allnames string, sourcecollectionidentifier bigint"
    with pytest.raises(SparkRuntimeException, match="4294967297 does not fit"):
        conform_to_schema(table(spark, schema, [("", "", 2**32 + 1)])).collect()
