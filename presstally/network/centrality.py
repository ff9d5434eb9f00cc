"""Centrality measures for names: PageRank and shortest-path distance from source names."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from presstally.network.graph import NameGraph
from presstally.operators.joins import repeated_join, rows_fit_broadcast
from presstally.workspace import materialize, new_folder, scratch

# Materialize scores at this iteration interval to limit both query plan size and recomputation
# after an executor is lost.
_STEPS_PER_TABLE = 4


def pagerank(
    graph: NameGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``degree`` and weighted PageRank ``score`` of each non-isolated name.

    Runs for exactly the given number of ``iterations``, with no convergence check.
    """
    spark = graph.links.sparkSession
    arcs = graph.arcs().drop("neighbour_rows")
    # The graph is undirected, so a node's incoming arcs also give its degree and total weight.
    node_aggs = [F.count("*").alias("degree"), F.sum("together").alias("weight")]
    output_path = new_folder(spark, "pagerank")
    with scratch(spark):
        node_stats = materialize(arcs.groupBy("id").agg(*node_aggs))
        num_nodes = max(node_stats.count(), 1)
        scores = node_stats.withColumn("score", lit(1 / num_nodes))
        incoming_score = F.sum(col("per_weight") * col("together"))
        next_score = ((1 - damping) / num_nodes + damping * incoming_score).alias(
            "score"
        )
        with repeated_join(
            arcs, "id", small=rows_fit_broadcast(spark, num_nodes, 2)
        ) as join_arcs:
            for iteration in range(iterations):
                contribs = scores.select(
                    "id", (col("score") / col("weight")).alias("per_weight")
                )
                if iteration and iteration % _STEPS_PER_TABLE == 0:
                    contribs = materialize(contribs)
                contribs_by_target = join_arcs(contribs).groupBy(
                    col("neighbour").alias("id")
                )
                scores = contribs_by_target.agg(*node_aggs, next_score)
            named_scores = scores.join(graph.nodes, "id").select(
                "name", "degree", "score"
            )
            return materialize(named_scores, output_path)


def shortest_paths_from(graph: NameGraph, sources: DataFrame) -> DataFrame:
    """Find shortest paths from the ``name`` rows of ``sources`` to every reachable name.

    ``hops`` is the path length and ``via`` is the predecessor, with ties broken by name order.
    Uses breadth-first search with no depth limit. The graph is undirected, so only the current
    and previous frontiers need to be checked for visited nodes.
    """
    spark = graph.links.sparkSession
    sources = materialize(sources.select("name"))
    levels_path = new_folder(spark, "levels")
    frontier = prev_frontier = materialize(
        graph.nodes.join(sources, "name").select("id")
    )
    can_broadcast = rows_fit_broadcast(spark, graph.nodes.count(), 1)
    with repeated_join(
        graph.arcs().select("id", "neighbour"), "id", small=can_broadcast
    ) as join_arcs:
        for hops in count(1):
            reached = (
                join_arcs(frontier)
                .groupBy("neighbour")
                .agg(F.min("id"))
                .toDF("id", "via")
            )
            unvisited = reached.join(frontier.union(prev_frontier), "id", "left_anti")
            level = materialize(unvisited, f"{levels_path}/hops={hops}")
            if level.isEmpty():
                break
            frontier, prev_frontier = level.select("id"), frontier

    levels = spark.read.schema("id bigint, via bigint, hops bigint").parquet(
        levels_path
    )
    named_paths = graph.with_name(levels, "via", "via_name").join(graph.nodes, "id")
    source_rows = sources.select("name", lit(0).cast("long"), lit(None).cast("string"))
    return named_paths.select("name", "hops", col("via_name").alias("via")).union(
        source_rows
    )
