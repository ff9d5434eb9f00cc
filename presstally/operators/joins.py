"""Joins that handle skewed keys.

A lookup table is broadcast only after its size has been checked against the session's broadcast
threshold. A larger one uses a shuffle join with salting: the rows of each hot key are spread
across salt values (the ``_lane`` column), and its lookup rows are replicated for every salt.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, NumericType

from presstally.workspace import materialize

ROWS_PER_SALT_SETTING = "spark.presstally.laneRows"
DEFAULT_ROWS_PER_SALT = 500_000

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/10,000 of the
# rows and is joined with a single salt value.
MAX_HOT_KEYS = 10_000

# Caps the broadcast size of ``split_by_bloom_filter``, at one 64-bit word per non-empty bucket.
FILTER_BUCKETS = 2**20

_ROW_BYTES = 16
_FIELD_BYTES = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def rows_fit_broadcast(spark: SparkSession, rows: int, num_fields: int) -> bool:
    """Check whether a known number of fixed-width rows fits within the broadcast threshold."""
    return rows * (_ROW_BYTES + _FIELD_BYTES * num_fields) <= broadcast_limit(spark)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast threshold, estimating its size in one small job."""
    limit = broadcast_limit(df.sparkSession)
    row_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        value = col(field.name)
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            row_bytes += _FIELD_BYTES * zeroifnull(array_size(value))
        elif not isinstance(data_type, NumericType):
            row_bytes += zeroifnull(octet_length(value.cast("string")))
    return limit >= 0 and (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names with null-safe equality. Supports inner and left-side joins."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in ``lookup``, plus false positives, without shuffling ``rows``.

    ``lookup`` may have any number of keys, but the false positive rate grows with that number.
    Downstream steps must ignore or remove the false positives.
    """
    return split_by_bloom_filter(rows, lookup, keys)[0]


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for the keys in ``lookup`` and definite non-matches.

    ``rows`` are not shuffled. Only a Bloom filter is broadcast, in which each lookup key sets
    three bits of its hash bucket.
    """
    bucket = pmod(F.hash(*keys), FILTER_BUCKETS).alias("_bucket")
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), hash_bits.bitwiseAND(63).cast("int")
        )
        for hash_bits in (shiftright(xxhash64(*keys), shift) for shift in (0, 6, 12))
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = broadcast(lookup.groupBy(bucket).agg(bit_or(mask).alias("_bits")))
    joined = rows.select("*", bucket).join(bloom_filter, "_bucket", "left")
    may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return tuple(
        joined.filter(cond).drop("_bucket", "_bits") for cond in (may_match, ~may_match)
    )


def join_sparse(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join materialized tables, keeping most unmatched ``rows`` out of the shuffle."""
    candidates, unmatched = split_by_bloom_filter(rows, lookup, keys)
    return candidates.join(lookup, [*keys], "left").unionByName(
        unmatched, allowMissingColumns=True
    )


class SaltPlan:
    """The hot keys of a table and the number of salt values each one needs.

    If ``counted_by`` names a column, ``rows`` has one row per key with its count in that column.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], counted_by: str | None = None
    ):
        rows_per_salt = int(
            rows.sparkSession.conf.get(
                ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)
            )
        )
        self._keys = list(keys)
        counts = (
            rows if counted_by else rows.groupBy(*keys).agg(count("*").alias("_rows"))
        )
        # Materialize so that both sides of a join see the same hot keys even if tasks are retried.
        self._hot = materialize(
            counts.select(
                *keys, ceil(col(counted_by or "_rows") / rows_per_salt).alias("_lanes")
            )
            .filter(col("_lanes") > 1)
            .orderBy(desc("_lanes"))
            .limit(MAX_HOT_KEYS)
        )

    @property
    def join_keys(self) -> list[str]:
        """The original join keys plus the salt column."""
        return [*self._keys, "_lane"]

    def deal(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign each row a salt by hashing the ``by`` columns, or all columns by default."""
        salt = pmod(xxhash64(*(by or rows.columns)), col("_lanes"))
        return self._with_lane_count(rows).withColumn("_lane", salt).drop("_lanes")

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row for every salt value of its key."""
        salt = explode(sequence(lit(0), col("_lanes") - 1))
        return self._with_lane_count(lookup).withColumn("_lane", salt).drop("_lanes")

    def _with_lane_count(self, rows: DataFrame) -> DataFrame:
        joined = join_null_safe(rows, broadcast(self._hot), self._keys, "left")
        return joined.fillna({"_lanes": 1})


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    small: bool | None = None,
    keys_like: DataFrame | None = None,
    counted_by: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``lookup``, which has few rows per key.

    Either side may be read twice, so both should be materialized or cheap to derive from a
    materialized table. Aggregate exact duplicates in ``rows`` first, as they would share a salt.
    ``small`` is the result of a broadcast size check that the caller has already made.
    ``keys_like`` is a cheaper table with the same keys as ``rows``, used to detect hot keys.
    ``counted_by`` is a column of ``lookup`` that holds the precomputed count of ``rows`` per key.
    """

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        return (
            join_null_safe(left, right, on, how)
            if null_safe
            else left.join(right, [*on], how)
        )

    if small is None:
        small = fits_broadcast(lookup)
    if small:
        return join(rows, broadcast(lookup), keys)
    if counted_by:
        salt_plan = SaltPlan(lookup, keys, counted_by)
        # Force a sort-merge join: both sides grow together, and Spark would otherwise broadcast
        # either one based on its file size.
        replicated = salt_plan.copy(lookup).hint("merge")
    else:
        salt_plan = SaltPlan(rows if keys_like is None else keys_like, keys)
        replicated = salt_plan.copy(lookup)
    return join(salt_plan.deal(rows), replicated, salt_plan.join_keys).drop("_lane")


@contextmanager
def repeated_join(
    rows: DataFrame, key: str, *, small: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner joins materialized ``rows`` to a new lookup in each iteration.

    ``small`` means every lookup is known to fit the broadcast threshold. Otherwise ``rows`` are
    shuffled once up front, and each iteration shuffles only its lookup. The cache is only an
    optimisation: a lost block is recomputed from the materialized table. Results must be
    materialized before the context exits.
    """
    if small:
        yield lambda lookup: rows.join(broadcast(lookup), key)
        return
    salt_plan = SaltPlan(rows, [key])
    keys = salt_plan.join_keys
    salted = (
        salt_plan.deal(rows).repartition(*keys).sortWithinPartitions(*keys).persist()
    )
    try:
        # The planner can rely on a cache's partitioning only once the cache is populated.
        salted.count()
        yield lambda lookup: salted.join(
            salt_plan.copy(lookup).hint("merge"), keys
        ).drop("_lane")
    finally:
        salted.unpersist()
