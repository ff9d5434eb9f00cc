"""Exact top-k inner-product search by columnar branch and bound (de Vries et al., SIGMOD 2002).

Spark cogroups every query block with every candidate block. Candidates are stored in columnar
layout, and scores are accumulated a few dimensions at a time. By Cauchy-Schwarz, the remainder of
a score is at most the product of the two vectors' norms over the remaining dimensions. After each
step, candidates that can no longer reach the k-th best score are pruned and the rest compacted.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    row_number,
    size,
    transform,
    xxhash64,
)

from presstally.llm.tasks import map_cogroups
from presstally.llm.vectors import (
    as_matrix,
    replicate_to_blocks,
    is_finite,
    hash_to_block,
)
from presstally.workspace import materialize

# Target number of vector components per query or candidate block.
BLOCK_VALUES = 1 << 21

# Below this squared norm, neither an inner product nor the difference of two overflows 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_MIN_BLOCK_ROWS = 2_048
_TILE_KEY = ("query_block", "candidate_block")
_HIT_COLUMNS = ("query_row", "query_id", "vec_id", "score")


def top_inner_products(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    *,
    scale: int = 1_024,
    step: int = 16,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` other rows per ``is_query`` row as ``(query_id, rank, vec_id, score)``.

    Requires ``vec_id`` and ``embedding``. Each component ``x`` is quantized to
    ``floor(scale * x)``, so scores are exact integers; ties go to the smaller id. ``step`` is the
    number of dimensions accumulated between pruning passes.

    A row is excluded if its id is null, if its vector is null or has a null or non-finite
    component, or if its scaled norm reaches 2**31, where scores could overflow. Shorter vectors
    are zero-padded. Duplicate rows are treated as separate queries and candidates. A query with
    fewer than ``k`` candidates returns all of them.
    """
    if k < 1 or step < 1:
        raise ValueError("k and step must be at least 1")
    spark = embeddings.sparkSession
    quantized_df = materialize(_quantize(embeddings, is_query, scale))
    num_vectors, num_queries, width = quantized_df.agg(
        count("*"), count_if("is_query"), greatest(F.max(size("vector")), lit(1))
    ).first()
    rows_per_block = max(1, block_values // width)
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, num_vectors // _MIN_BLOCK_ROWS
    )
    num_candidate_blocks = max(
        1, math.ceil(num_vectors / rows_per_block), min_parallelism
    )
    num_query_blocks = max(1, math.ceil(num_queries / rows_per_block))

    # File name and row index distinguish even duplicate rows, and are stable across task retries.
    vectors_df = quantized_df.withColumn(
        "row", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    queries_df = vectors_df.filter("is_query").withColumns(
        {
            "query_block": hash_to_block(num_query_blocks, "row"),
            "candidate_block": replicate_to_blocks(num_candidate_blocks),
        }
    )
    candidates_df = vectors_df.withColumns(
        {
            "query_block": replicate_to_blocks(num_query_blocks),
            "candidate_block": hash_to_block(num_candidate_blocks, "row"),
        }
    )
    search = partial(_search_tile, k=k, width=width, step=step)
    hits_df = map_cogroups(
        queries_df,
        candidates_df,
        _TILE_KEY,
        search,
        " long, ".join(_HIT_COLUMNS) + " long",
    )
    rank_window = Window.partitionBy("query_id", "query_row").orderBy(
        desc("score"), "vec_id"
    )
    rank = row_number().over(rank_window).alias("rank")
    return hits_df.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


class ColumnarBlock:
    """Integer vectors in columnar layout, with suffix norms after every ``step`` dimensions."""

    def __init__(self, vectors: np.ndarray, step: int, kind: type = np.int64):
        self._columns = np.ascontiguousarray(vectors.T, kind)
        self._step = step
        self._rest = _suffix_norms(self._columns, step)

    def survivors(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` vectors, including ties with the k-th."""
        columns, suffix_norms = self._columns, self._rest
        query = query.astype(columns.dtype)
        active_indices = np.arange(columns.shape[1])
        scores = np.zeros(len(active_indices), columns.dtype)
        k, lower_bounds = min(k, len(active_indices)), []
        for query_suffix_norm in _suffix_norms(query, self._step):
            scores += query[: self._step] @ columns[: self._step]
            query = query[self._step :]
            columns = columns[self._step :]
            # Fully scoring the current top k gives a lower bound on the k-th best score.
            top_indices = np.argpartition(scores, -k)[-k:]
            lower_bounds.append(
                (scores[top_indices] + query @ columns[:, top_indices]).min()
            )
            unpruned = np.flatnonzero(
                max(lower_bounds) - scores <= query_suffix_norm * suffix_norms[0]
            )
            suffix_norms = suffix_norms[1:]
            # Compaction is only worth the copy when many candidates are pruned.
            if 2 * len(unpruned) <= len(active_indices) or not len(query):
                active_indices = active_indices[unpruned]
                scores = scores[unpruned]
                columns = columns[:, unpruned]
                suffix_norms = suffix_norms[:, unpruned]
        return active_indices, scores.astype(np.int64)


def _suffix_norms(columns: np.ndarray, step: int) -> np.ndarray:
    """Return the L2 norm of the dimensions remaining after each chunk of ``step``, rounded up."""
    squares = np.square(columns, dtype=np.float64)
    chunk_sums = np.add.reduceat(squares, np.arange(0, len(columns), step))
    suffix_sums = np.zeros_like(chunk_sums)
    suffix_sums[:-1] = np.cumsum(chunk_sums[:0:-1], axis=0)[::-1]
    return np.sqrt(suffix_sums) * (1 + 1e-9)


def _quantize(embeddings: DataFrame, is_query: Column, scale: int) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite("embedding")
        & (squared_norm_bound < _MAX_SQUARED_NORM)
    )
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"),
        transform(scaled, lambda x: floor(x).cast("int")).alias("vector"),
        is_query.eqNullSafe(True).alias("is_query"),
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, width: int, step: int
) -> pa.Table:
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if len(queries) and len(candidates):
        query_matrix = as_matrix(queries["vector"], width, np.int64)
        candidate_matrix = as_matrix(candidates["vector"], width, np.int64)
        vec_ids = candidates["vec_id"].to_numpy()
        row_ids = candidates["row"].to_numpy()
        # Doubles multiply much faster, and are exact on integers below 2**53.
        score_bound = (
            width
            * int(np.abs(query_matrix).max())
            * int(np.abs(candidate_matrix).max())
        )
        block = ColumnarBlock(
            candidate_matrix, step, np.float64 if score_bound < 2**52 else np.int64
        )
        for query, query_id, query_row in zip(
            query_matrix, queries["vec_id"].to_numpy(), queries["row"].to_numpy()
        ):
            # Request k + 1, since the results may include the query's own row.
            indices, scores = block.survivors(query, k + 1)
            not_self = (vec_ids[indices] != query_id) | (row_ids[indices] != query_row)
            hit_ids = vec_ids[indices[not_self]]
            scores = scores[not_self]
            top_indices = np.lexsort((hit_ids, -scores))[:k]
            hits.append(
                np.array(
                    np.broadcast_arrays(
                        query_row, query_id, hit_ids[top_indices], scores[top_indices]
                    )
                )
            )
    return pa.table(dict(zip(_HIT_COLUMNS, np.concatenate(hits, axis=1))))
