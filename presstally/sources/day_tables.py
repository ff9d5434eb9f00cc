"""Read and write tables and text files partitioned by day."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, when

from presstally.filesystem import list_names, list_partition_values

DAY_PARTITION_COLUMN = "day_folder"

_SPARK_METADATA_PREFIXES = ("_SUCCESS", "._SUCCESS", "_temporary", ".spark-staging")


class OverwriteMode(Enum):
    """Write behavior when the table exists. Values are Spark's partition overwrite modes."""

    FAILS = None
    REPLACES_TABLE = "static"
    REPLACES_OWN_FOLDERS = "dynamic"


def partitioned_writer(
    df: DataFrame, partition_col: str, prebalanced_df: DataFrame | None = None
) -> DataFrameWriter:
    """Return a writer that partitions by ``partition_col`` and produces evenly sized files.

    Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
    ``prebalanced_df`` holds extra rows read from such files, which are written without a shuffle.
    """
    balanced_df = df.hint("rebalance", partition_col)
    return (
        balanced_df if prebalanced_df is None else balanced_df.union(prebalanced_df)
    ).write.partitionBy(partition_col)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    mode: OverwriteMode,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col`` and read the table back.

    Fails if ``path`` contains anything but such a table, to avoid overwriting unrelated data.
    """
    spark = df.sparkSession
    for name in list_names(spark, path):
        if not name.startswith((f"{partition_col}=", *_SPARK_METADATA_PREFIXES)):
            raise FileExistsError(
                f"{path} holds {name}, so it is no table divided by {partition_col}"
            )
    writer = partitioned_writer(df, partition_col).format(file_format)
    if mode is not OverwriteMode.FAILS:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", mode.value)
    writer.save(path)
    if not list_partition_values(spark, path, partition_col):
        return df.filter(lit(False))
    return spark.read.load(path, file_format, df.schema).select(*df.columns)


def day_folder(day: Column, fallback: Column | str = "undated") -> Column:
    """Return the partition value for a string day key.

    Day keys are unvalidated strings. Those that do not look like a date in 1900-2099 go to the
    ``fallback`` partition, so bad data cannot create an unbounded number of partitions or put
    special characters into a path.
    """
    looks_like_date = day.rlike(r"\A(19|20)[0-9]{2}(0[1-9]|1[0-2])[0-3][0-9]\z")
    return when(looks_like_date, day).otherwise(fallback)


def write_day_table(df: DataFrame, path: str, mode: OverwriteMode) -> DataFrame:
    """Write ``df`` partitioned by its string ``day`` key and read the table back."""
    partitioned_df = df.withColumn(DAY_PARTITION_COLUMN, day_folder(col("day")))
    return write_partitioned(partitioned_df, path, DAY_PARTITION_COLUMN, mode).drop(
        DAY_PARTITION_COLUMN
    )


def read_day_partition(spark: SparkSession, path: str, day: str | None) -> DataFrame:
    """Read one day of a table written by :func:`write_day_table`, using partition pruning."""
    day_key = lit(day).cast("string")
    partition_filter = col(DAY_PARTITION_COLUMN).cast("string") == day_folder(day_key)
    return (
        spark.read.parquet(path)
        .filter(partition_filter & col("day").eqNullSafe(day_key))
        .drop(DAY_PARTITION_COLUMN)
    )
