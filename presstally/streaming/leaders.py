"""Incrementally maintained top-k rankings.

Spark's state store holds the running counts and emits those updated by each batch. Counts never
decrease, so a period's new top k can be computed from its previous top k and the updated counts.
The work per batch scales with the batch size, not with the size of the affected periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from presstally.operators.mentions import (
    counts_by_day_key,
    mentions,
    aggregate_mentions,
    with_calendar_day,
)
from presstally.operators.ranking import TOP_TEN, top_exact
from presstally.sources.day_tables import day_folder
from presstally.sources.segments import parse_strict_records
from presstally.sources.versioned import VersionedTable
from presstally.streaming.job import StreamJob


class _RunningTopNames(StreamJob):
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, ranking: VersionedTable, k: int
    ):
        super().__init__(spark, folder)
        self.ranking = ranking
        self.k = k

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        period_cols = self.ranking.schema.names[:1]
        batch_top_k = self._keep(top_exact(batch_df, period_cols, self.k))
        partitions = self.ranking.parts_of(batch_top_k)
        merged = (
            self.ranking.read(partitions, before=batch_id)
            .unionByName(batch_top_k)
            .groupBy(*period_cols, "name")
            .agg(F.max("mentions").alias("mentions"))
        )
        self.ranking.commit(
            batch_id, top_exact(merged, period_cols, self.k), replacing=partitions
        )

    def result(self) -> DataFrame:
        return self.ranking.read()


class DailyTopNames(_RunningTopNames):
    """Maintains the strict daily ranking from segment files, accepting arbitrarily late lines."""

    columns = ("line_text",)

    def __init__(self, spark: SparkSession, folder: str, k: int = TOP_TEN):
        schema = "day string, name string, mentions bigint, rnk bigint"
        ranking = VersionedTable(
            spark, f"{folder}/ranking", schema, day_folder(col("day"))
        )
        super().__init__(spark, folder, ranking, k)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return counts_by_day_key(parse_strict_records(stream_df))


class HourlyTopNames(_RunningTopNames):
    """Ranks names in one-hour windows sliding every 15 minutes. Late rows update their windows."""

    columns = ("pubdate", "allnames")

    def __init__(self, spark: SparkSession, folder: str, k: int = TOP_TEN):
        schema = "window_start timestamp_ntz, name string, mentions bigint, rnk bigint"
        start_day = col("window_start").cast("date")
        ranking = VersionedTable(spark, f"{folder}/ranking", schema, start_day)
        super().__init__(spark, folder, ranking, k)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window = F.window("published_at", "60 minutes", "15 minutes")
        mentions_df = mentions(with_calendar_day(stream_df), "published_at")
        return aggregate_mentions(
            mentions_df.withColumn("window_start", window["start"]),
            "window_start",
            "name",
        )
