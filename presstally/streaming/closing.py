"""Daily rankings that are finalized once and never updated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from presstally.functions.dates import (
    DAY_CLOSE_DELAY,
    late_arrival_cutoff,
    published_on,
)
from presstally.operators.mentions import name_counts, aggregate_mentions
from presstally.operators.ranking import TOP_TEN, top_with_ties
from presstally.sources.schema import ARCHIVE_SCHEMA
from presstally.sources.versioned import VersionedTable, month_partition
from presstally.streaming.job import StreamJob


class ClosedDays(StreamJob):
    """Appends a day to ``rankings`` once the feed's ``loaded_at`` passes its late-arrival cutoff.

    Lateness is based on each row's ``loaded_at`` rather than a watermark, so the result does not
    depend on micro-batch boundaries. Late and undated rows are quarantined in ``set_aside`` with
    all their columns.
    """

    columns = tuple(ARCHIVE_SCHEMA.names)

    def __init__(self, spark: SparkSession, folder: str, k: int = TOP_TEN):
        super().__init__(spark, folder)
        self.k = k
        schema = "day date, name string, mentions bigint"
        day = col("day")
        self.open_counts = VersionedTable(spark, f"{folder}/open_counts", schema, day)
        self.rankings = VersionedTable(
            spark, f"{folder}/rankings", f"{schema}, rnk bigint", day
        )
        rejected_schema = StructType(
            [*ARCHIVE_SCHEMA, StructField("reason", StringType())]
        )
        self.set_aside = VersionedTable(
            spark, f"{folder}/set_aside", rejected_schema, month_partition("loaded_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        day = col("day")
        is_finalized = day.cast("string").isin(self.rankings.parts(before=batch_id))
        is_late = (col("loaded_at") >= late_arrival_cutoff(day)) | is_finalized
        reason = when(day.isNull(), "undated").when(is_late, "late")
        rejected = when(
            reason.isNotNull(), struct(*self.columns, reason.alias("reason"))
        )
        dated = batch_df.withColumn("day", published_on(col("pubdate")))
        flagged = self._keep(
            dated.select(day, "loaded_at", "allnames", rejected.alias("rejected"))
        )

        max_loaded_at = flagged.agg(F.max("loaded_at")).first()[0]
        if max_loaded_at is None:
            return
        self.set_aside.commit(
            batch_id, flagged.filter("rejected IS NOT NULL").select("rejected.*")
        )
        last_closed_day = (max_loaded_at - DAY_CLOSE_DELAY).date()
        self._close(batch_id, last_closed_day, flagged.filter("rejected IS NULL"))

    def finish(self) -> None:
        empty_df = self.set_aside.read([]).withColumn("day", lit(None).cast("date"))
        if self.open_counts.parts():
            self._close(f"end-{len(self.open_counts.batches)}", date.max, empty_df)

    def result(self) -> DataFrame:
        return self.rankings.read()

    def _close(self, batch_id: str, last_day: date, articles: DataFrame) -> None:
        """Finalize rankings through ``last_day`` and store the counts for days still open."""
        is_due = col("day") <= lit(last_day)
        due_days = {
            day
            for day in self.open_counts.parts(before=batch_id)
            if day <= last_day.isoformat()
        }
        stored = self.open_counts.read(
            due_days - {*self.rankings.parts(before=batch_id)}, before=batch_id
        )
        counts = stored.unionByName(name_counts(articles.filter(is_due), "day"))
        totals = aggregate_mentions(counts, "day", "name", weight=col("mentions"))
        self.rankings.commit(batch_id, top_with_ties(totals, ["day"], self.k))
        self.open_counts.commit(
            batch_id, name_counts(articles.filter(~is_due), "day"), replacing=due_days
        )
