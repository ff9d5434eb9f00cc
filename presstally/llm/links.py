"""Group linked near duplicates into connected components without enumerating all pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from presstally.operators.components import connected_components
from presstally.operators.joins import join_lookup
from presstally.shipping import ship_library
from presstally.workspace import materialize

# Maximum number of links a task processes at a time during graph contraction.
MAX_LINKS_PER_TASK = 500_000


class UnionFind:
    """Vectorized union-find over the integers in ``range(size)``."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union ``left`` and ``right`` element-wise; ``roots`` then holds each set's minimum."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def label_connected_components(
    nodes: DataFrame, links: DataFrame, task_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Add ``group_least``, the minimum ``least`` value in each node's connected component.

    ``nodes`` has a unique 64-bit ``node`` and a ``least`` column of any orderable type; ``links``
    connects nodes ``a`` and ``b``. Both must be materialized. Nulls in ``least`` are ignored
    unless a component has no other value.
    """
    ship_library(links.sparkSession)
    components = connected_components(links, partial(_find_local_roots, task_links))
    labelled_nodes = materialize(
        nodes.join(components.toDF("node", "component"), "node", "left")
    )
    linked_nodes = labelled_nodes.filter(col("component").isNotNull())
    component_stats = materialize(
        linked_nodes.groupBy("component").agg(
            F.min("least").alias("group_least"), count("*").alias("group_nodes")
        )
    )
    isolated_nodes = labelled_nodes.filter(col("component").isNull()).withColumn(
        "group_least", col("least")
    )
    grouped_nodes = join_lookup(
        linked_nodes, component_stats, ["component"], counted_by="group_nodes"
    )
    return (
        grouped_nodes.drop("group_nodes").unionByName(isolated_nodes).drop("component")
    )


def _find_local_roots(task_links: int, links: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``head``: the lowest-ranked node reachable within any one chunk of links."""
    coalesced = links.coalesce(links.count() // task_links + 1)
    emit_fn = partial(_emit_candidate_roots, task_links, seed)
    candidates = coalesced.mapInArrow(emit_fn, "id long, head long, rank long")
    return candidates.groupBy("id").agg(min_by("head", "rank").alias("head"))


def _emit_candidate_roots(
    task_links: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # An odd multiplier permutes the 64-bit ids, identically across tasks but differently per pass.
    multiplier, offset = np.random.default_rng(seed).integers(-(2**63), 2**63, 2) | 1
    for chunk in _rebatch(batches, task_links):
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        ranks, first_indices, inverse_indices = np.unique(
            endpoints * multiplier + offset, return_index=True, return_inverse=True
        )
        forest = UnionFind(len(ranks))
        forest.unite(*np.split(inverse_indices, 2))
        ids = endpoints[first_indices]
        yield pa.record_batch(
            {"id": ids, "head": ids[forest.roots], "rank": ranks[forest.roots]}
        )


def _rebatch(batches: Iterator[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [batch] if buffer is None else [*buffer.to_batches(), batch]
        )
        while len(buffer) >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and len(buffer):
        yield buffer
