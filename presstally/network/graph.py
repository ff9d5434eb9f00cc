"""Build the co-occurrence graph of names mentioned in the same articles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    expr,
    inline,
    least,
    monotonically_increasing_id,
    struct,
)

from presstally.network.casts import members, pair_up, regroup
from presstally.operators.joins import join_lookup
from presstally.workspace import materialize


@dataclass(frozen=True)
class NameGraph:
    """Materialized nodes and edges. Algorithms operate on IDs and look up names at the end.

    Attributes:
        nodes: ``id``, ``name`` and ``rows``, the number of articles that mention the name. IDs are
            assigned in name order, so the smallest ID in a set identifies the name sorted first.
        links: Undirected edges with node IDs ``a < b``, the co-occurrence count ``together``, and
            each node's article count in ``a_rows`` and ``b_rows``.
    """

    nodes: DataFrame
    links: DataFrame

    def arcs(self) -> DataFrame:
        """Expand each undirected edge into two directed arcs, from ``id`` to ``neighbour``."""
        directions = [
            struct(
                col(src).alias("id"),
                col(dst).alias("neighbour"),
                col(f"{dst}_rows").alias("neighbour_rows"),
            )
            for src, dst in ("ab", "ba")
        ]
        return self.links.select(inline(array(*directions)), "together")

    def with_name(
        self, df: DataFrame, id_column: str = "id", output_column: str = "name"
    ) -> DataFrame:
        """Left join node names onto a materialized ``df``; unmatched IDs get a null name."""
        names = self.nodes.select(
            col("id").alias(id_column), col("name").alias(output_column)
        )
        return join_lookup(df, names, [id_column], "left")


def build_graph(
    name_sets: DataFrame,
    min_cooccurrences: int = 2,
    min_jaccard: Fraction = Fraction(0),
    group_columns: Sequence[str] = (),
) -> NameGraph:
    """Build a graph with an edge between each pair of names that co-occur often enough.

    A pair must share at least ``min_cooccurrences`` articles, and its article sets must have a
    Jaccard similarity of at least ``min_jaccard``. With ``group_columns``, each group has its own
    nodes. Infrequent names are filtered out before pairing, and pairs whose upper bound falls
    below the thresholds are pruned map-side.
    """
    node_key = [*group_columns, "name"]
    memberships = members(name_sets, *group_columns).drop("position")
    bitmap = bit_or(expr("shiftleft(1L, pmod(hash(`cast`), 64))"))
    nodes = materialize(
        memberships.groupBy(*node_key)
        .agg(F.sum("copies").alias("rows"), bitmap.alias("footprint"))
        .filter(col("rows") >= min_cooccurrences)
        .orderBy(*node_key)
        .withColumn("id", monotonically_increasing_id())
    )
    node_sets = regroup(
        join_lookup(memberships, nodes, node_key), struct("id", "rows", "footprint")
    )

    def meets_thresholds(cooccurrences: Column) -> Column:
        union_size = col("a_rows") + col("b_rows") - cooccurrences
        meets_jaccard = (
            cooccurrences * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        return (cooccurrences >= min_cooccurrences) & meets_jaccard

    edges = (
        pair_up(node_sets)
        .select(
            "a.id",
            "a.rows",
            "b.id",
            "b.rows",
            "copies",
            _cooccurrence_upper_bound(col("a"), col("b")),
        )
        .toDF("a", "a_rows", "b", "b_rows", "copies", "at_most")
        .filter(meets_thresholds(col("at_most")))
        .groupBy("a", "b", "a_rows", "b_rows")
        .agg(F.sum("copies").alias("together"))
        .filter(meets_thresholds(col("together")))
    )
    return NameGraph(nodes.drop("footprint"), materialize(edges))


def _cooccurrence_upper_bound(left: Column, right: Column) -> Column:
    """Compute an upper bound on two names' co-occurrence count from their ``footprint`` bitmaps.

    Each article sets one of 64 bits in the bitmap of every name it mentions, so a shared article
    sets the same bit in both. The intersection undercounts only where both names have several
    articles colliding on one bit, so the smaller collision count is added.
    """
    collisions = [node["rows"] - bit_count(node["footprint"]) for node in (left, right)]
    return bit_count(left["footprint"].bitwiseAND(right["footprint"])) + least(
        *collisions
    )
