"""Measure similarity between news outlets based on the names they mention."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    posexplode,
    size,
    sqrt,
    struct,
)

from presstally.operators.mentions import name_counts
from presstally.operators.ranking import top_exact
from presstally.workspace import materialize

# A major outlet has at least 1 / MAX_MAJOR_SOURCES of all mentions, which caps their number.
MAX_MAJOR_SOURCES = 1_000

_SOURCE = "sourcecommonname"


def rank_similar_sources(articles: DataFrame, k: int = 5) -> DataFrame:
    """Return each major outlet's top ``k`` peers by cosine similarity of name mention counts."""
    counts = materialize(
        name_counts(articles.filter(col(_SOURCE).isNotNull()), _SOURCE)
    )
    total_mentions = counts.agg(F.sum("mentions")).scalar()
    source_stats = counts.groupBy(_SOURCE).agg(
        F.sum("mentions").alias("mentions"),
        sqrt(F.sum(F.pow("mentions", 2))).alias("norm"),
    )
    major_sources = materialize(
        source_stats.filter(col("mentions") * MAX_MAJOR_SOURCES >= total_mentions)
        .agg(collect_list(struct(_SOURCE, "norm")).alias("majors"))
        .select(posexplode("majors").alias("index", "major"))
        .select("index", "major.*")
    )
    name_vectors = (
        counts.join(broadcast(major_sources), _SOURCE)
        .groupBy("name")
        .agg(collect_list(struct("index", "mentions")).alias("cells"))
        .filter(size("cells") > 1)
    )
    other_sources = major_sources.toDF("other_index", "other_source", "other_norm")
    similarity = col("product") / (col("norm") * col("other_norm"))
    scored_pairs = (
        _dot_products(name_vectors.select("cells"))
        .join(broadcast(major_sources), "index")
        .join(broadcast(other_sources), "other_index")
        .select(_SOURCE, "other_source", similarity.alias("similarity"))
    )
    return top_exact(
        scored_pairs, [_SOURCE], k, [F.round("similarity", 9).desc(), "other_source"]
    )


def _dot_products(name_vectors: DataFrame) -> DataFrame:
    """Compute the non-zero dot products between distinct outlets.

    Each input row is one name's sparse vector of ``(index, mentions)`` entries. A self-join on name
    would produce up to a million rows per widely covered name. Instead, each task accumulates one
    outlet-by-outlet matrix, and only these partial matrices are summed.
    """
    matrix_size = MAX_MAJOR_SOURCES
    names_per_block = 128

    def accumulate_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((matrix_size, matrix_size))
        for batch in batches:
            for start in range(0, batch.num_rows, names_per_block):
                vectors = batch["cells"].slice(start, names_per_block)
                source_indices, mentions = (
                    field.to_numpy() for field in vectors.flatten().flatten()
                )
                unique_sources, col_indices = np.unique(
                    source_indices, return_inverse=True
                )
                row_indices = np.repeat(
                    np.arange(len(vectors)), vectors.value_lengths().to_numpy()
                )
                block = np.zeros((len(vectors), len(unique_sources)))
                block[row_indices, col_indices] = mentions
                products[np.ix_(unique_sources, unique_sources)] += block.T @ block
        np.fill_diagonal(products, 0)
        rows, cols = np.nonzero(products)
        yield pa.record_batch(
            {"index": rows, "other_index": cols, "product": products[rows, cols]}
        )

    partial_sums = name_vectors.mapInArrow(
        accumulate_products, "index bigint, other_index bigint, product double"
    )
    return partial_sums.groupBy("index", "other_index").agg(
        F.sum("product").alias("product")
    )
