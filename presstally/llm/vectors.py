"""Shared helpers for embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, forall, lit, pmod, sequence, xxhash64


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its components are finite. Never returns null."""
    # Spark orders NaN above infinity.
    return forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert a list column without nulls to a matrix with one zero-padded row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width), dtype)
    value_mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def hash_to_block(num_blocks: Column | int, *keys: Column | str) -> Column:
    """Assign a row to one of ``num_blocks`` blocks by hashing ``keys``."""
    return pmod(xxhash64(*keys), lit(num_blocks)).cast("int")


def replicate_to_blocks(num_blocks: Column | int) -> Column:
    """Replicate a row to each of ``num_blocks`` blocks."""
    return explode(sequence(lit(0), (lit(num_blocks) - 1).cast("int")))
