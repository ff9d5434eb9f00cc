"""Test that streaming results are unaffected by mid-batch failures and batch boundaries."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from presstally import catalog
from presstally.sources.tables import TABLE_SCHEMAS, read_table
from presstally.streaming import queries
from presstally.streaming.alerts import WatchAlerts
from presstally.streaming.closing import ClosedDays
from presstally.streaming.episodes import NameEpisodes
from presstally.streaming.feeds import replay_archive, watch_articles
from presstally.streaming.redeliveries import FirstDeliveries, RevisedCounts
from tests.builders import archive, build_archive_table, article, collect_sorted, table
from tests.comparison import assert_matches_sql


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the stream source and runs a job until caught up."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batch(job, rows):
        pq.write_table(
            build_archive_table(rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        job.start(watch_articles(spark, str(input_dir))).awaitTermination()
        return collect_sorted(job.result())

    return run_batch


def test_alerts_when_rows_with_same_load_time_span_batches(
    spark, odd_dir, tmp_path, deliver
):
    rows = pq.read_table(f"{odd_dir}/articles.parquet").sort_by("loaded_at").to_pylist()
    split_index = [row["gkgrecordid"] for row in rows].index("20240310-flood") + 30
    job = WatchAlerts(
        spark, str(tmp_path / "job"), read_table(spark, odd_dir, "watchlists")
    )
    deliver(job, rows[:split_index])
    deliver(job, rows[split_index:])
    assert_matches_sql(
        job.result(), catalog.get_job_sql(queries.stream_watchlist_alerts), odd_dir
    )


def test_alert_fires_once_in_batch_that_reaches_threshold(spark, tmp_path, deliver):
    day = date(2024, 3, 1)
    late_ts = datetime(2024, 3, 5)
    watchlists_df = table(
        spark, TABLE_SCHEMAS["watchlists"], [(1, 7, "Ada", day, day, 3)]
    )
    job = WatchAlerts(spark, str(tmp_path / "job"), watchlists_df)
    assert deliver(job, [article("Ada", "Ada", "Bo")]) == []
    assert deliver(job, [article("Ada", loaded_at=late_ts)]) == [
        (1, day, 7, "Ada", late_ts)
    ]
    assert deliver(job, [article("Ada", loaded_at=late_ts)]) == [
        (1, day, 7, "Ada", late_ts)
    ]


def test_alerts_with_skewed_watchlist_over_many_days(
    spark, tmp_path, deliver, as_if_large
):
    days = [date(2024, 1, 20) + timedelta(days=offset) for offset in range(50)]
    watchlist_rows = [
        (n, 0, "Ada", days[n % 50], days[n % 47], 1 + n % 90) for n in range(2_000)
    ]

    def get_load_time(day, mentions):
        return datetime.combine(day, datetime.min.time()) + timedelta(
            hours=-(-mentions // 25)
        )

    rows = [
        article(
            *["Ada"] * 25,
            pubdate=f"{day:%Y%m%d}000000",
            loaded_at=get_load_time(day, total),
        )
        for day in days
        for total in (25, 50, 75)
    ]
    watchlists_df = table(spark, TABLE_SCHEMAS["watchlists"], watchlist_rows)
    assert deliver(WatchAlerts(spark, str(tmp_path / "job"), watchlists_df), rows) == [
        (watch_id, day, 0, "Ada", get_load_time(day, threshold))
        for watch_id, _, _, start_date, end_date, threshold in watchlist_rows
        for day in days
        if start_date <= day <= end_date and threshold <= 75
    ]


@pytest.mark.parametrize(
    ("kind", "written"),
    [(RevisedCounts, {"counts": 2, "versions": 1}), (NameEpisodes, {"episodes": 2})],
)
def test_small_batch_writes_only_deltas(spark, tmp_path, deliver, kind, written):
    job = kind(spark, str(tmp_path / "job"))
    deliver(job, [article(f"Name {n}", gkgrecordid=f"20240301-{n}") for n in range(50)])
    dirs_before = {
        table_name: getattr(job, table_name).live_folders(1) for table_name in written
    }
    deliver(
        job,
        [article("Name 1", gkgrecordid="20240301-0", loaded_at=datetime(2024, 3, 2))],
    )
    for table_name, expected_count in written.items():
        dirs_after = getattr(job, table_name).live_folders(1)
        assert dirs_before[table_name] < dirs_after
        assert (
            spark.read.parquet(*dirs_after - dirs_before[table_name]).count()
            == expected_count
        )


def test_batch_prunes_unrelated_episode_partitions(
    spark, tmp_path, deliver, monkeypatch
):
    job = NameEpisodes(spark, str(tmp_path / "job"), timedelta(days=1))
    deliver(job, [article("Ada", f"Guest {day}", day=day) for day in range(1, 31)])
    read_calls, original_read = [], job.episodes.read
    monkeypatch.setattr(
        job.episodes,
        "read",
        lambda parts=None, **kwargs: read_calls.append(parts)
        or original_read(parts, **kwargs),
    )
    episodes = deliver(
        job, [article("Ada", day=2), article("Ada", pubdate="19700101000000")]
    )
    assert read_calls[0] == [
        *(f"2024-03-0{day}-1" for day in range(1, 6)),
        "2024-03-30-256",
    ]
    assert [row[3] for row in episodes if row[0] == "Ada"] == [1, 31]


def test_backlog_is_processed_in_ordered_bounded_batches(spark, tmp_path):
    rows = [
        article(f"Day {day}", day=day, gkgrecordid=str(day % 2)) for day in range(1, 6)
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for age, row in enumerate(reversed(rows)):
        pq.write_table(build_archive_table([row]), path := input_dir / f"{age}.parquet")
        os.utime(path, (0, path.stat().st_mtime - 30 * 86_400 * age))
    stream_job, replay_job = (
        FirstDeliveries(spark, str(tmp_path / name)) for name in "ab"
    )
    stream_job.start(
        watch_articles(spark, str(input_dir), batch_bytes=1)
    ).awaitTermination()
    replay_archive(replay_job, archive(spark, rows), size=1)
    for job in (stream_job, replay_job):
        assert len(job.delivered.batches) == 5
        assert collect_sorted(job.result(), "allnames") == [("Day 1,0",), ("Day 2,0",)]


def test_day_is_published_on_close_and_never_updated(spark, tmp_path, deliver):
    job = ClosedDays(spark, str(tmp_path / "job"))
    cutoff = datetime(2024, 3, 2, 2)
    day1_rows = [(date(2024, 3, 1), "Ada", 1, 1)]
    assert deliver(job, [article("Ada"), article("Cy", pubdate="2024")]) == []
    assert (
        deliver(job, [article("Bo", day=day, loaded_at=cutoff) for day in (1, 2)])
        == day1_rows
    )
    assert deliver(job, [article("Out of order")]) == day1_rows
    job.finish()
    assert collect_sorted(job.result()) == [*day1_rows, (date(2024, 3, 2), "Bo", 1, 1)]
    assert collect_sorted(job.set_aside.read(), "reason", "allnames") == [
        ("late", "Bo,0"),
        ("late", "Out of order,0"),
        ("undated", "Cy,0"),
    ]


def test_drops_duplicate_arriving_years_later(spark, tmp_path, deliver):
    job = FirstDeliveries(spark, str(tmp_path / "job"))
    initial = deliver(
        job, [article("Ada", gkgrecordid="20240301-1", extras="kept"), article("Bo")]
    )
    duplicate = article("Cy", gkgrecordid="20240301-1", loaded_at=datetime(2034, 1, 1))
    assert deliver(job, [duplicate]) == initial
    assert collect_sorted(job.result(), "allnames", "extras") == [("Ada,0", "kept")]
    assert collect_sorted(job.unidentified.read(), "allnames") == [("Bo,0",)]


def test_revision_retracts_previous_mentions_across_days(spark, tmp_path, deliver):
    job = RevisedCounts(spark, str(tmp_path / "job"))
    assert deliver(job, [article("Ada", gkgrecordid="1")]) == [("20240301", "Ada", 1)]
    assert deliver(job, [article("Cy", day=2, gkgrecordid="1")]) == [
        ("20240302", "Cy", 1)
    ]
    assert deliver(job, [article("Bo", day=2, gkgrecordid="1")]) == [
        ("20240302", "Cy", 1)
    ]
    assert deliver(job, [article(day=3, gkgrecordid="1", allnames=None)]) == []


def test_late_row_merges_two_episodes(spark, tmp_path, deliver):
    job = NameEpisodes(spark, str(tmp_path / "job"))
    initial_rows = [
        article("Ada", pubdate=ts) for ts in ("20240301200000", "20240302080000")
    ]
    assert len(deliver(job, initial_rows)) == 2
    merged = deliver(job, [article("Ada", pubdate="20240302020000")])
    assert merged == [("Ada", datetime(2024, 3, 1, 20), datetime(2024, 3, 2, 8), 3)]
    assert deliver(job, []) == merged
