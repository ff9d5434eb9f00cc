"""Helpers for running Python on executors over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from presstally.shipping import ship_library


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` across all shuffle partitions, regardless of its size.

    Without an explicit count, Spark would coalesce partitions that are small but costly to process.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: DataType | str,
) -> DataFrame:
    """Map each Arrow batch of ``df`` to zero or more batches with the given ``schema``."""
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)
            # Workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each group. The caller must bound group sizes."""
    ship_library(left.sparkSession)
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    left, right = (
        repartition_by_keys(df.toDF(*df.columns), *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def text_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes so that even invalid UTF-8 reaches Python. Nulls become empty."""
    return coalesce(text, lit("")).cast("binary")


def make_text_udf(
    spark: SparkSession, func: Callable[[bytes], object], return_type: DataType
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to the bytes of each text, one row at a time."""
    ship_library(spark)
    arrow_type = to_arrow_type(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    udf = arrow_udf(process_batch, return_type)
    return lambda text: udf(text_bytes(text))


def slice_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of up to ``target_bytes`` of ``column``, plus at most one row."""
    lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array by splitting ``data`` at byte ``offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
