"""Pack document pieces into training sequences with very little padding.

Only the length histogram is collected to the driver. The resulting plan assigns a slot to the n-th
piece of each length, so a piece's placement follows from its position when sorted by length. Even
a length shared by most pieces is distributed across tasks, which avoids skew.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from presstally.llm.documents import unpack_row
from presstally.llm.packing_plan import Layout, plan_sequences
from presstally.llm.tasks import lengths_to_offsets
from presstally.operators.sequences import number_rows
from presstally.shipping import ship_library
from presstally.workspace import materialize, scratch


class PlacementIndex:
    """Lookup from a piece's position in length order to its planned sequence and offset."""

    def __init__(self, layouts: Sequence[Layout]):
        runs, sequence_id = [], 0
        for layout in layouts:
            offset = 0
            for length, count in layout.runs:
                runs.append((length, sequence_id, offset, count, layout.repeats))
                offset += length * count
            sequence_id += layout.repeats
        self._runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._first_positions = lengths_to_offsets(self._runs[:, 3] * self._runs[:, 4])

    def places(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset for each position. All three are zero-based."""
        run_index = self._first_positions.searchsorted(positions, "right") - 1
        length, first_sequence, first_offset, count, _ = self._runs[run_index].T
        repeat_index, slot_index = np.divmod(
            positions - self._first_positions[run_index], count
        )
        return first_sequence + repeat_index, first_offset + slot_index * length


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    depth: int = 5,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its ``length``.

    Every row, including duplicates, gets its own slot. A sequence's pieces are contiguous from
    offset 0 and total at most ``capacity``. Raises ValueError if any length is null or outside
    ``[1, capacity]``. ``depth`` is the maximum number of pieces in a fitted pattern; sequences of
    leftover pieces have no such limit. ``order`` names the tie-breaker columns for pieces of equal
    length; these columns may contain nulls.
    """
    spark = pieces.sparkSession
    ship_library(spark)
    with scratch(spark):
        # A unique id, stable once materialized, lets the sort split equal rows across partitions.
        materialized = materialize(
            pieces.select(
                struct("*").alias("row"), monotonically_increasing_id().alias("serial")
            )
        )
        histogram = _compute_length_histogram(materialized, capacity)
        sort_keys = [col("row")[name] for name in ("length", *order)]
        numbered = number_rows(materialized, [*sort_keys, "serial"], "position")
    placement_index = spark.sparkContext.broadcast(
        PlacementIndex(plan_sequences(histogram, depth))
    )

    def get_placements(positions: pa.Array) -> pa.Array:
        placements = placement_index.value.places(positions.to_numpy() - 1)
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    placement = arrow_udf(get_placements, "sequence_id long, offset long")("position")
    return unpack_row(
        numbered.withColumn("place", placement),
        {name: col("place")[name] for name in ("sequence_id", "offset")},
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build ``(sequence_id, ids, offsets, doc_ids)`` from packed pieces with binary ``ids``.

    ``offsets`` holds the start of each piece, for building attention masks.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _compute_length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    length = col("row.length")
    counts = df.groupBy(when(length.between(1, capacity), length).otherwise(0)).count()
    histogram = np.zeros(capacity + 1, np.int64)
    for piece_length, count in counts.collect():
        histogram[piece_length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram
