"""A versioned Parquet table with atomic, idempotent batch commits.

Plain Parquet tables cannot update several partitions atomically, and a job cannot overwrite the
files it is reading. Here rows are partitioned by ``part``, usually a day. A batch writes new files
for the partitions it changes and then publishes a small commit file listing the current
directories of every partition. A failure before that leaves the table unchanged, and files are
immutable. Concurrent writers are not supported.

    <path>/data/<write id>/part=<part>/*.parquet
    <path>/commits/<sequence>-<batch>.json
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from presstally import filesystem
from presstally.sources.day_tables import partitioned_writer

# Once a partition has this many directories, the next batch compacts them into one.
MAX_FOLDERS_PER_PART = 32

# A writer deletes a directory it wrote once it has been unreferenced for more versions than this.
KEPT_VERSIONS = 32

_ADDITIVE = "presstally.additive"
_BATCH_NAME = r"[\w.-]+"
_COMMIT_NAME = re.compile(rf"[0-9]+-({_BATCH_NAME})\.json")


def month_partition(time_col: str) -> Column:
    """Truncate a date or timestamp column to its month, for tables too small to partition daily."""
    return trunc(col(time_col).cast("date"), "month")


def additive_schema(keys_ddl: str, total_col: str) -> StructType:
    """Build a schema whose rows are deltas to ``total_col``, so batches only need to append.

    Reads sum the deltas by the key columns in ``keys_ddl`` and drop keys whose total is zero.
    """
    return StructType.fromDDL(keys_ddl).add(
        total_col, "long", metadata={_ADDITIVE: True}
    )


def _sum_deltas(df: DataFrame) -> DataFrame:
    for total_col in (field.name for field in df.schema if _ADDITIVE in field.metadata):
        totals = df.groupBy(df.drop(total_col).columns).agg(
            F.sum(total_col).alias(total_col)
        )
        df = totals.filter(col(total_col) != 0)
    return df


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a non-empty versioned or plain Parquet table, inferring the schema."""
    if not filesystem.exists(spark, f"{path}/commits"):
        return spark.read.parquet(path)
    data_dirs = VersionedTable(spark, path, StructType(), lit(None)).live_folders(1)
    return _sum_deltas(spark.read.parquet(*data_dirs, recursiveFileLookup=True))


class VersionedTable:
    """A handle to the versioned table at ``path``, which need not exist yet.

    ``part`` is the partition expression. Its values must be non-null, contain only letters, digits
    and dashes, and have bounded cardinality.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, part: Column
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.part = part.cast("string")
        commit_files = filesystem.list_names(spark, f"{path}/commits")
        self._batches = [
            match[1] for match in map(_COMMIT_NAME.fullmatch, commit_files) if match
        ]
        self._own_folders: dict[str, int] = {}

    @property
    def batches(self) -> tuple[str, ...]:
        """The committed batch IDs, oldest first."""
        return tuple(self._batches)

    def parts(self, *, before: str | None = None) -> list[str]:
        """List the non-empty partitions. See :meth:`read` for ``before``."""
        return sorted(self._folders(before))

    def parts_of(self, df: DataFrame) -> list[str]:
        """List the distinct partition values in ``df``."""
        return sorted(row[0] for row in df.select(self.part).distinct().collect())

    def read(
        self, partitions: Collection[str] | None = None, *, before: str | None = None
    ) -> DataFrame:
        """Read the given partitions, or all partitions by default.

        With ``before``, read the snapshot preceding that batch, or the latest if it is uncommitted.
        A retried batch thus sees the same input as its first attempt, whichever tables it had
        already committed to.
        """
        data_dirs = [
            self._data_folder(write_id, part)
            for part, write_ids in self._folders(before).items()
            if partitions is None or part in partitions
            for write_id in write_ids
        ]
        if not data_dirs:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_cols).filter(lit(False))
        reader = self.spark.read.schema(self.schema)
        return _sum_deltas(reader.parquet(*data_dirs, recursiveFileLookup=True))

    def commit(
        self,
        batch_id: str,
        df: DataFrame,
        replacing: Collection[str] = (),
        keeping: DataFrame | None = None,
    ) -> None:
        """Append ``df``, overwriting the ``replacing`` partitions. No-op if already committed.

        ``keeping`` holds rows to retain from those partitions; they are copied without a shuffle.
        """
        if batch_id in self._batches:
            return
        if not re.fullmatch(_BATCH_NAME, batch_id):
            raise ValueError(
                f"a batch is named with letters, digits, dots and dashes: {batch_id!r}"
            )
        retained = {
            part: ids
            for part, ids in self._folders(None).items()
            if part not in replacing
        }
        manifest = {
            part: ids
            for part, ids in retained.items()
            if len(ids) < MAX_FOLDERS_PER_PART
        }
        df = df.to(self.schema)
        if partitions_to_compact := retained.keys() - manifest.keys():
            df = df.union(self.read(partitions_to_compact))

        write_id = uuid.uuid4().hex
        write_path = f"{self.path}/data/{write_id}"
        prebalanced_df = (
            None if keeping is None else keeping.withColumn("part", self.part)
        )
        partitioned_writer(
            df.withColumn("part", self.part), "part", prebalanced_df
        ).parquet(write_path)
        for part in filesystem.list_partition_values(self.spark, write_path, "part"):
            manifest.setdefault(part, []).append(write_id)
            self._own_folders[self._data_folder(write_id, part)] = len(self._batches)
        self._publish(batch_id, manifest)
        self._expire_own_folders()

    def live_folders(self, num_versions: int = 2) -> set[str]:
        """Return the latest versions' data directories. A retention job may delete all others."""
        snapshot_bounds = [None, *self._batches[::-1]][:num_versions]
        return {
            self._data_folder(write_id, part)
            for before in snapshot_bounds
            for part, write_ids in self._folders(before).items()
            for write_id in write_ids
        }

    def _expire_own_folders(self) -> None:
        version = len(self._batches)
        self._own_folders |= dict.fromkeys(
            self.live_folders(1) & {*self._own_folders}, version
        )
        for data_dir, last_used_version in list(self._own_folders.items()):
            if last_used_version + KEPT_VERSIONS < version:
                fs, hadoop_path = filesystem.get_fs_and_path(self.spark, data_dir)
                fs.delete(hadoop_path, True)
                del self._own_folders[data_dir]

    def _publish(self, batch_id: str, manifest: dict[str, list[str]]) -> None:
        sequence = len(self._batches)
        if filesystem.glob_exists(self.spark, self._commit_file(sequence, "*")):
            raise FileExistsError(
                f"another writer has changed {self.path} since it was opened"
            )
        manifest_json = json.dumps(manifest, sort_keys=True)
        filesystem.publish_small_file(
            self.spark, self._commit_file(sequence, batch_id), manifest_json
        )
        self._batches.append(batch_id)

    def _folders(self, before: str | None) -> dict[str, list[str]]:
        version = (
            self._batches.index(before)
            if before in self._batches
            else len(self._batches)
        )
        if version == 0:
            return {}
        commit_file = self._commit_file(version - 1, self._batches[version - 1])
        return json.loads(filesystem.read_small_file(self.spark, commit_file))

    def _data_folder(self, write_id: str, part: str) -> str:
        return f"{self.path}/data/{write_id}/part={part}"

    def _commit_file(self, sequence: int, batch_id: str) -> str:
        return f"{self.path}/commits/{sequence:010d}-{batch_id}.json"
