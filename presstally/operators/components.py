"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node picks a representative: itself or a neighbour, whichever has the
lowest newly seeded hash. Nodes with the same representative are contracted into one. The graph
shrinks by a constant factor on average, so even a long chain needs only a logarithmic number of
iterations, each cheaper than the last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from presstally.operators.joins import join_lookup, rows_fit_broadcast
from presstally.workspace import materialize, new_folder, scratch


def symmetrize_edges(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each ``(a, b)`` edge into two ``(id, neighbour)`` rows, one per direction."""
    directions = [
        struct(col(src).alias("id"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return links.select(inline(array(*directions)), *extra_cols)


def relabel_edges(
    links: DataFrame, labels: DataFrame, *, small: bool | None = None
) -> DataFrame:
    """Relabel both endpoints of materialized ``(a, b)`` edges using (node, label) rows."""
    relabelled = links
    for endpoint in "ab":
        lookup = labels.toDF(endpoint, "_label")
        joined = join_lookup(
            relabelled, lookup, [endpoint], small=small, keys_like=links
        )
        relabelled = joined.withColumn(endpoint, col("_label")).drop("_label")
    return relabelled


def first_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Return ``(id, head)``, where ``head`` is the node or neighbour with the lowest seeded hash."""
    candidate = explode(array("id", "neighbour")).alias("head")
    representative = min_by("head", xxhash64(lit(seed), "head")).alias("head")
    return (
        symmetrize_edges(links)
        .select("id", candidate)
        .groupBy("id")
        .agg(representative)
    )


def connected_components(
    links: DataFrame,
    choose_representatives: Callable[[DataFrame, int], DataFrame] = first_neighbours,
) -> DataFrame:
    """Return ``(id, component)`` for each node of materialized ``(a, b)`` edges with 64-bit ids.

    A component is labelled by one of its nodes, not necessarily the smallest.
    ``choose_representatives`` may map each node to any node in its component; more distant
    representatives reduce the number of iterations.
    """
    spark = links.sparkSession
    links = links.select("a", "b")
    output_dir = new_folder(spark, "components")
    with scratch(spark):
        iterations: list[tuple[DataFrame, bool]] = []
        while (edge_count := links.count()) or not iterations:
            small = rows_fit_broadcast(spark, 2 * edge_count, 2)
            representatives = materialize(
                choose_representatives(links, len(iterations))
            )
            iterations.append((representatives, small))
            contracted = relabel_edges(links, representatives, small=small).filter(
                col("a") != col("b")
            )
            canonical = contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            )
            links = materialize(canonical.distinct())

        # Propagate labels from representatives to their nodes, starting at the smallest graph.
        labels, labels_small = iterations.pop()
        for representatives, small in reversed(iterations):
            parent_labels = labels.toDF("head", "label")
            lookup = parent_labels if labels_small else materialize(parent_labels)
            joined = join_lookup(
                representatives, lookup, ["head"], "left", small=labels_small
            )
            labels, labels_small = joined.select("id", coalesce("label", "head")), small
        return materialize(labels.toDF("id", "component"), output_dir)
