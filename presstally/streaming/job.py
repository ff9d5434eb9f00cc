"""Base class and shared configuration for streaming jobs.

Most jobs must accept arbitrarily late rows, so a watermark could never evict their state.
They store it in :class:`~presstally.sources.versioned.VersionedTable` instances partitioned by
day, where a batch reads only the affected days and mostly appends to them. Spark's checkpoint
replays an interrupted batch with the same rows and batch ID, and table commits are idempotent
per batch ID; together these give exactly-once semantics.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from presstally.workspace import materialize, scratch

# State store defaults, which the session can override: keep state on disk in RocksDB and use
# changelog checkpointing. Row count tracking is off because it costs an extra lookup per update.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them."""

    # The input columns that the job reads.
    columns: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches reach :meth:`apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply one prepared micro-batch to the tables. The same batch may be retried."""

    def finish(self) -> None:
        """Flush any pending results at the end of the input."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored result."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a processing-time ``interval``, or with ``availableNow`` if unset.

        ``partitions`` overrides the session's shuffle partition count. The state store keeps the
        count from its first run, and each partition adds a small overhead to every batch.
        """
        writer = (
            self.prepare(stream_df.select(*self.columns))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        conf = stream_df.sparkSession.conf
        settings = {
            key: conf.get(key, None) or value for key, value in STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with _start_lock, _override_settings(stream_df.sparkSession, settings):
            return writer.foreachBatch(self._run_batch).trigger(**trigger).start()

    def _run_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        with scratch(self.spark):
            self.apply(batch_df, f"batch-{batch_number}")

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for this batch and read it in the job's session, not the stream's."""
        return materialize(df, reader=self.spark)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
