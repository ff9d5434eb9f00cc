"""Sessionization of each name's mentions into episodes separated by an inactivity gap."""

from __future__ import annotations

import math
from bisect import bisect_left
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    date_diff,
    explode,
    greatest,
    lit,
    log,
    sequence,
)

from presstally.functions.dates import slot_number
from presstally.operators.joins import bloom_prefilter
from presstally.operators.mentions import mentions, with_calendar_day
from presstally.sources.versioned import VersionedTable, additive_schema
from presstally.streaming.job import StreamJob

SESSION_GAP = timedelta(hours=6)

# Episodes are partitioned by end date and by duration in days, rounded up to a power of this base.
_DURATION_BUCKET_BASE = 16


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each name's ``(first_seen, last_seen, mentions)`` spans at most ``gap`` apart."""
    name_window = Window.partitionBy("name").orderBy("first_seen")
    max_prior_end = F.max("last_seen").over(
        name_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("starts_anew", col("first_seen") > max_prior_end + lit(gap))
        .withColumn("episode", count_if("starts_anew").over(name_window))
        .groupBy("name", "episode")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("mentions").alias("mentions"),
        )
        .drop("episode")
    )


class NameEpisodes(StreamJob):
    """Maintains all open and closed ``episodes``. Late rows can extend or merge them.

    Mentions are pre-aggregated to one span per name and time slot. Slots are ``gap`` long, so a
    span cannot contain a session boundary. Even a hot key therefore contributes only a few rows
    per day to the merge. Each batch appends its merged episodes and retracts those they replace.
    """

    columns = ("pubdate", "allnames")

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self.silence = gap
        key_schema = "name string, first_seen timestamp_ntz, last_seen timestamp_ntz"
        schema = additive_schema(key_schema, "mentions")
        self.episodes = VersionedTable(
            spark, f"{folder}/episodes", schema, _episode_partition()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        slotted = with_calendar_day(stream_df).withColumn(
            "slot", self._slot("published_at")
        )
        return mentions(slotted, "slot", "published_at")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        spans = self._keep(
            batch_df.groupBy("name", "slot").agg(
                F.min("published_at").alias("first_seen"),
                F.max("published_at").alias("last_seen"),
                count("*").alias("mentions"),
            )
        )
        candidates = self.episodes.read(
            self._parts_in_reach(spans, batch_id), before=batch_id
        )
        slot_range = sequence(self._slot("first_seen") - 1, self._slot("last_seen") + 1)
        affected = self._keep(
            bloom_prefilter(candidates, spans, ["name"])
            .withColumn("slot", explode(slot_range))
            .join(spans, ["name", "slot"], "left_semi")
            .drop("slot")
            .distinct()
        )
        merged = merge_spans(affected.unionByName(spans.drop("slot")), self.silence)
        retractions = affected.withColumn("mentions", -col("mentions"))
        self.episodes.commit(batch_id, merged.unionByName(retractions))

    def result(self) -> DataFrame:
        return self.episodes.read()

    def _slot(self, column: str) -> Column:
        return slot_number(col(column), self.silence)

    def _parts_in_reach(self, spans: DataFrame, batch_id: str) -> list[str]:
        """Prune partitions by value to those whose episodes could merge with ``spans``."""
        start_dates = spans.select(col("first_seen").cast("date")).distinct()
        start_days = sorted(day.toordinal() for (day,) in start_dates.collect())
        # A span lasts at most one gap and can merge with an episode up to one more gap later.
        margin_days = math.ceil(2 * self.silence / timedelta(days=1))

        def may_overlap(partition: str) -> bool:
            end_date, _, max_duration = partition.rpartition("-")
            end_day = date.fromisoformat(end_date).toordinal()
            index = bisect_left(start_days, end_day - int(max_duration) - margin_days)
            return (
                index < len(start_days) and start_days[index] <= end_day + margin_days
            )

        return list(filter(may_overlap, self.episodes.parts(before=batch_id)))


def _episode_partition() -> Column:
    days = greatest(date_diff("last_seen", "first_seen"), lit(1))
    duration_bucket = F.pow(
        _DURATION_BUCKET_BASE, ceil(log(float(_DURATION_BUCKET_BASE), days))
    ).cast("long")
    return concat_ws("-", col("last_seen").cast("date"), duration_bucket)
