"""Daily name counts, updated incrementally from weekly loads."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from presstally import filesystem
from presstally.functions.dates import time_literal
from presstally.operators.mentions import mentions, with_day_key
from presstally.sources.day_tables import day_folder
from presstally.sources.versioned import VersionedTable
from presstally.workspace import materialize

_WEEK = timedelta(weeks=1)


def weekly_count_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by :func:`apply_weekly_loads`.

    A complete week's batch id is the date of its Monday. A week that is still loading uses
    ``<monday>.<mention count>``, and its counts are saved to ``<path>/open_weeks/<batch id>``.
    """
    schema = "day string, name string, mentions bigint, last_loaded_at timestamp_ntz"
    return VersionedTable(spark, path, schema, day_folder(col("day")))


def apply_weekly_loads(
    table: VersionedTable, articles: DataFrame, *, until: date | None = None
) -> list[str]:
    """Apply the counts for each pending ``loaded_at`` week, oldest first, and return those weeks.

    The latest week may be incomplete, so the next run recounts it and applies the delta.
    If ``until`` is given, the week containing it and all later weeks are skipped instead, and
    earlier weeks are assumed to be complete.
    """
    loaded_at = col("loaded_at")
    pending = articles
    for start, end in _merge_week_ranges(
        batch_id for batch_id in table.batches if "." not in batch_id
    ):
        is_applied = (loaded_at >= time_literal(start)) & (
            loaded_at < time_literal(end)
        )
        pending = pending.filter(~is_applied)
    week = trunc(loaded_at.cast("date"), "week")
    if until is not None:
        pending = pending.filter(week <= lit(until - _WEEK))

    # Aggregate all pending weeks in one scan; the filters skip files from weeks already applied.
    pending_counts = materialize(
        mentions(
            with_day_key(pending).withColumn("week", week), "week", "day", "loaded_at"
        )
        .groupBy("week", "day", "name")
        .agg(count("*").alias("mentions"), F.max(loaded_at).alias("last_loaded_at")),
        divided_by="week",
    )
    mentions_by_week = dict(
        pending_counts.groupBy("week").agg(F.sum("mentions")).collect()
    )
    applied_weeks = []
    for week_start in sorted(mentions_by_week):
        counts, batch_id = (
            pending_counts.filter(col("week") == lit(week_start)).drop("week"),
            week_start.isoformat(),
        )
        if until is None and week_start == max(mentions_by_week):
            batch_id = f"{week_start}.{mentions_by_week[week_start]}"
            _save_open_week(table, batch_id, counts)
        if batch_id not in table.batches:
            _apply_count_deltas(
                table,
                batch_id,
                counts.unionByName(_build_reversal_deltas(table, week_start)),
            )
            applied_weeks.append(week_start.isoformat())
    return applied_weeks


def _save_open_week(table: VersionedTable, batch_id: str, counts: DataFrame) -> None:
    """Save an open week's counts before the commit, so they exist for every committed batch."""
    batch_dir = f"{table.path}/open_weeks/{batch_id}"
    if not filesystem.exists(table.spark, batch_dir):
        counts.write.parquet(staging_path := filesystem.make_staging_path(batch_dir))
        filesystem.publish(table.spark, staging_path, batch_dir)


def _build_reversal_deltas(table: VersionedTable, week_start: date) -> DataFrame:
    """Return negative deltas that reverse the counts already applied for a week."""
    prior_batches = [
        batch_id for batch_id in table.batches if batch_id.startswith(f"{week_start}.")
    ]
    if not prior_batches:
        return table.read([])
    counts = table.spark.read.schema(table.schema).parquet(
        f"{table.path}/open_weeks/{prior_batches[-1]}"
    )
    return counts.withColumn("mentions", -col("mentions"))


def _apply_count_deltas(
    table: VersionedTable, batch_id: str, deltas: DataFrame
) -> None:
    """Add materialized ``deltas`` to the counts, rewriting only the affected day partitions."""
    partitions = table.parts_of(deltas)
    totals = (
        table.read(partitions)
        .unionByName(deltas)
        .groupBy("day", "name")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )
    table.commit(batch_id, totals.filter(col("mentions") != 0), replacing=partitions)


def _merge_week_ranges(week_starts: Iterable[str]) -> list[tuple[datetime, datetime]]:
    """Merge consecutive weeks into ``[start, end)`` ranges."""
    starts = {datetime.fromisoformat(week_start) for week_start in week_starts}
    ends = {start + _WEEK for start in starts}
    return list(zip(sorted(starts - ends), sorted(ends - starts)))
