"""Row numbers and running totals, computed without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from presstally.workspace import checkpoint_partitions

# ``monotonically_increasing_id`` stores a row's position within its partition in this many low
# bits, and the partition id in the upper bits.
_POSITION_BITS = 33


def number_rows(
    rows: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Sort all rows and number them 1, 2, ... in ``output_col``.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions;
    only those sizes are collected. The result stays sorted within and across partitions.
    """
    sorted_rows = checkpoint_partitions(
        rows.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS)
    sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    # Encode as JSON so that even a very long list reaches the JVM in one call.
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<long>"),
        partition_id.cast("int"),
    )
    return sorted_rows.withColumn(
        output_col, offset + col(output_col) - shiftleft(partition_id, _POSITION_BITS)
    )


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per non-null key, ordered by ``order_col``.

    ``block`` must be non-decreasing in ``order_col``. Sums are computed within each block and
    offset by the total of the preceding blocks, so a hot key is spread over as many tasks as it
    has blocks.
    """
    with_block = rows.withColumn("_block", block)
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    offsets = (
        with_block.groupBy(*keys, "_block")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *keys,
            "_block",
            (F.sum("_total").over(across_blocks) - col("_total")).alias("_start"),
        )
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy(order_col)
    return (
        with_block.join(offsets, [*keys, "_block"])
        .withColumn(output_col, col("_start") + F.sum(value_col).over(within_block))
        .drop("_block", "_start")
    )
