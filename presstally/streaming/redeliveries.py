"""Streaming deduplication of redelivered records, keeping either the first or latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from presstally.ingest.records import record_table
from presstally.operators.deliveries import (
    RECORD_ID,
    VERSION_ORDER,
    deduplicate_by_id,
    latest_per_id,
    filter_missing_id,
)
from presstally.operators.joins import bloom_prefilter
from presstally.operators.mentions import mentions, aggregate_mentions, with_day_key
from presstally.sources.day_tables import day_folder
from presstally.sources.schema import ARCHIVE_SCHEMA
from presstally.sources.versioned import (
    VersionedTable,
    month_partition,
    additive_schema,
)
from presstally.streaming.job import StreamJob


class FirstDeliveries(StreamJob):
    """Appends only the first occurrence of each record to ``delivered``.

    That table also serves as the deduplication state, so duplicates are dropped no matter how
    late they arrive. Rows without an ID are written to ``unidentified``.
    """

    columns = tuple(ARCHIVE_SCHEMA.names)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.delivered = record_table(spark, f"{folder}/delivered", ARCHIVE_SCHEMA)
        self.unidentified = VersionedTable(
            spark,
            f"{folder}/unidentified",
            ARCHIVE_SCHEMA,
            month_partition("loaded_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        deduplicated = self._keep(deduplicate_by_id(batch_df, VERSION_ORDER))
        existing = self.delivered.read(
            self.delivered.parts_of(deduplicated), before=batch_id
        )
        self.delivered.commit(
            batch_id, deduplicated.join(existing, RECORD_ID, "left_anti")
        )
        self.unidentified.commit(batch_id, filter_missing_id(batch_df))

    def result(self) -> DataFrame:
        return self.delivered.read()


class RevisedCounts(StreamJob):
    """Maintains daily ``counts`` based on the latest version of each record.

    ``versions`` stores each record's history so that a revision can retract its previous mentions.
    Both tables are append-only: a batch writes its newer versions and its count deltas.
    """

    columns = (RECORD_ID, *VERSION_ORDER)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        version_schema = f"{RECORD_ID} string, loaded_at timestamp_ntz, allnames string, pubdate string"
        count_schema = additive_schema("day string, name string", "mentions")
        self.versions = record_table(spark, f"{folder}/versions", version_schema)
        self.counts = VersionedTable(
            spark, f"{folder}/counts", count_schema, day_folder(col("day"))
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        incoming = self._keep(latest_per_id(batch_df))
        history = self.versions.read(self.versions.parts_of(incoming), before=batch_id)
        existing = latest_per_id(bloom_prefilter(history, incoming, [RECORD_ID]))

        version = struct(*VERSION_ORDER)
        old_version = col("old")
        joined = incoming.join(
            existing.select(RECORD_ID, version.alias("old")), RECORD_ID, "left"
        )
        upserts = self._keep(
            joined.filter(old_version.isNull() | (version > old_version))
        )

        added = (
            upserts.drop("old")
            .unionByName(filter_missing_id(batch_df))
            .select(*VERSION_ORDER)
        )
        changelog = added.withColumn("sign", lit(1)).union(
            upserts.select("old.*", lit(-1))
        )
        mentions_df = mentions(with_day_key(changelog), "day", "sign")
        deltas = aggregate_mentions(mentions_df, "day", "name", weight=col("sign"))
        self.counts.commit(batch_id, deltas.filter(col("mentions") != 0))
        self.versions.commit(batch_id, upserts.drop("old"))

    def result(self) -> DataFrame:
        return self.counts.read()
