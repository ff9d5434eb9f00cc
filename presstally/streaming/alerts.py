"""Streaming alerts for watched names that reach their daily mention threshold."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    inline,
    least,
    sequence,
    struct,
)

from presstally.functions.dates import slot_number
from presstally.operators.joins import join_lookup, bloom_prefilter
from presstally.operators.mentions import (
    mentions,
    aggregate_mentions,
    with_calendar_day,
)
from presstally.operators.sequences import running_total
from presstally.sources.versioned import (
    VersionedTable,
    month_partition,
    additive_schema,
)
from presstally.streaming.job import StreamJob

# Range join bucket width: a threshold is compared only with running totals in the same bucket.
_BAND_WIDTH = 64

_KEY = ["day", "name"]


class WatchAlerts(StreamJob):
    """Appends to ``alerts`` in the batch where a daily mention count reaches a watch's threshold.

    A total crosses a threshold only once, so alerts need no deduplication state. ``counts``
    covers all names, so a watch added later starts from the correct total. The crossing time is
    computed once per name, threshold and day, regardless of how many watches share it.
    """

    columns = ("loaded_at", "pubdate", "allnames")

    def __init__(self, spark: SparkSession, output_dir: str, watches: DataFrame):
        super().__init__(spark, output_dir)
        is_valid = col("watched_name").isNotNull() & (col("threshold") >= 1)
        self.watches = watches.filter(is_valid).withColumn("name", col("watched_name"))
        count_schema = additive_schema("day date, name string", "mentions")
        alert_schema = "watch_id bigint, day date, list_id bigint, watched_name string, alert_at timestamp_ntz"
        self.counts = VersionedTable(
            spark, f"{output_dir}/counts", count_schema, col("day")
        )
        self.alerts = VersionedTable(
            spark, f"{output_dir}/alerts", alert_schema, month_partition("day")
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return mentions(with_calendar_day(feed), "day", "loaded_at")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        increments = self._keep(aggregate_mentions(batch_df, *_KEY, "loaded_at"))
        previous_counts = self.counts.read(
            self.counts.parts_of(increments), before=batch_id
        )
        pending_keys = self._keep(
            self._still_open(
                increments, bloom_prefilter(previous_counts, increments, ["name"])
            )
        )
        crossings = self._keep(
            self._crossings(
                _running_total_ranges(join_lookup(increments, pending_keys, _KEY))
            )
        )
        self.alerts.commit(batch_id, self._fired(crossings))
        self.counts.commit(
            batch_id, aggregate_mentions(increments, *_KEY, weight=col("mentions"))
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _crossings(self, total_ranges: DataFrame) -> DataFrame:
        """Collect crossing dates and timestamps into ``days`` per name, threshold and ``month``."""
        bucketed_thresholds = self.watches.groupBy(
            "name", _band(col("threshold")).alias("band")
        ).agg(collect_set("threshold").alias("thresholds"))
        lower_bound = col("lowest")
        upper_bound = col("highest")
        crossed_thresholds = F.filter(
            "thresholds", lambda threshold: threshold.between(lower_bound, upper_bound)
        )
        crossing = struct("day", col("loaded_at").alias("alert_at"))
        return (
            join_lookup(total_ranges, self._keep(bucketed_thresholds), ["name", "band"])
            .withColumn("threshold", explode(crossed_thresholds))
            .groupBy("name", "threshold", month_partition("day").alias("month"))
            .agg(collect_list(crossing).alias("days"))
        )

    def _fired(self, crossings: DataFrame) -> DataFrame:
        """Return triggered alerts. Each watch does one lookup per active month with any crossing."""
        first_day = col("first_day")
        final_day = col("final_day")
        active_months = F.filter(
            "months",
            lambda month: month.between(month_partition("first_day"), final_day),
        )
        watches_by_month = (
            self.watches.withColumn(
                "months", crossings.agg(collect_set("month")).scalar()
            )
            .withColumn("month", explode(active_months))
            .drop("months")
        )
        matched_watches = join_lookup(
            watches_by_month, crossings, ["name", "threshold", "month"]
        )
        return matched_watches.select("*", inline("days")).filter(
            col("day").between(first_day, final_day)
        )

    def _still_open(
        self, increments: DataFrame, previous_counts: DataFrame
    ) -> DataFrame:
        """Return keys whose previous count (``start``) is below their max threshold (``ceiling``)."""
        max_thresholds = self.watches.groupBy("name").agg(
            F.max("threshold").alias("ceiling")
        )
        return (
            increments.select(*_KEY)
            .distinct()
            .join(max_thresholds, "name")
            .join(previous_counts.withColumnRenamed("mentions", "start"), _KEY, "left")
            .fillna({"start": 0})
            .filter(col("start") < col("ceiling"))
        )


def _running_total_ranges(increments: DataFrame) -> DataFrame:
    """Return each increment's running total range, ``lowest`` to ``highest``, by day and name."""
    minute = slot_number(col("loaded_at"), timedelta(minutes=1))
    total = col("start") + col("gained")
    lower_bound = col("lowest")
    upper_bound = col("highest")
    return (
        running_total(increments, _KEY, "loaded_at", minute, "mentions", "gained")
        .select(
            *_KEY,
            "loaded_at",
            (total - col("mentions") + 1).alias("lowest"),
            least(total, "ceiling").alias("highest"),
        )
        .filter(lower_bound <= upper_bound)
        .withColumn("band", explode(sequence(_band(lower_bound), _band(upper_bound))))
    )


def _band(total: Column) -> Column:
    return floor(total / _BAND_WIDTH)
