"""Resolve aliases to canonical names using the editorial alias change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from presstally.operators.joins import join_lookup
from presstally.operators.ranking import TOP_TEN, top_with_ties
from presstally.workspace import materialize


def get_latest_aliases(edits: DataFrame) -> DataFrame:
    """Return the latest ``(alias_name, target_name)`` per alias, excluding removed mappings."""
    latest_target = max_by("target_name", "alias_id").alias("target_name")
    return (
        edits.groupBy("alias_name")
        .agg(latest_target)
        .filter("target_name != alias_name")
    )


def resolve_aliases(edits: DataFrame) -> DataFrame:
    """Resolve each active ``alias_name`` to its ``final_name``, flagging cycles as ``endless``.

    An alias that leads into a cycle resolves to itself. Pointer jumping doubles the distance
    covered on each iteration, so a chain of n links takes about log2(n) iterations. If an
    iteration resolves no new aliases, all the remaining ones lead into cycles.
    """
    chains = materialize(
        get_latest_aliases(edits).select(
            "alias_name",
            col("target_name").alias("reached"),
            lit(False).alias("settled"),
        )
    )
    unresolved_count = chains.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_hops = chains.toDF("reached", "further", "further_settled")
        chains = materialize(
            join_lookup(chains, next_hops, ["reached"], "left").select(
                "alias_name",
                coalesce("further", "reached").alias("reached"),
                coalesce("further_settled", lit(True)).alias("settled"),
            )
        )
        unresolved_count, previous_count = (
            chains.filter(~col("settled")).count(),
            unresolved_count,
        )
    final_name = when(col("settled"), col("reached")).otherwise(col("alias_name"))
    return chains.select(
        "alias_name", final_name.alias("final_name"), (~col("settled")).alias("endless")
    )


def publish_aliases(resolved: DataFrame, folder: str) -> None:
    """Write all aliases to ``<folder>/aliases`` and cyclic ones to ``<folder>/endless`` for repair."""
    resolved.write.parquet(f"{folder}/aliases")
    resolved.filter("endless").select("alias_name").write.parquet(f"{folder}/endless")


def rank_canonical(
    counts: DataFrame, resolved: DataFrame, k: int = TOP_TEN
) -> DataFrame:
    """Rank daily counts by canonical name; ``merged_names`` is the number of spellings merged."""
    alias_lookup = resolved.select(col("alias_name").alias("name"), "final_name")
    canonical_counts = (
        counts.join(alias_lookup, "name", "left")
        .groupBy("day", coalesce("final_name", "name").alias("name"))
        .agg(F.sum("mentions").alias("mentions"), count("*").alias("merged_names"))
    )
    top_names = top_with_ties(canonical_counts, ["day"], k)
    return top_names.select("day", "name", "mentions", "rnk", "merged_names")
