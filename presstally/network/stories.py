"""Detect stories (connected components of co-occurring names) and track them over time."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_diff,
    expr,
    lag,
    least,
    lit,
    struct,
    when,
)

from presstally.network.graph import NameGraph, build_graph
from presstally.operators.components import connected_components
from presstally.operators.joins import join_lookup
from presstally.workspace import materialize

# Minimum Jaccard similarity between two names' article sets to link them in one story.
STORY_OVERLAP = Fraction(1, 5)


def find_stories(graph: NameGraph) -> DataFrame:
    """Return each linked node with its ``component``, story label (minimum name) and story size."""
    labelled_nodes = materialize(
        connected_components(graph.links).join(graph.nodes, "id")
    )
    stories = labelled_nodes.groupBy("component").agg(
        F.min("name").alias("story"), count("*").alias("story_size")
    )
    return join_lookup(labelled_nodes, materialize(stories), ["component"])


def trace_threads(
    name_sets: DataFrame,
    min_reports: int = 3,
    min_overlap: Fraction = Fraction(1, 8),
    max_gap_days: int = 2,
) -> DataFrame:
    """Find each day's stories in name sets grouped by ``day``, and link them into threads.

    Within a day, two names are linked if they share at least ``min_reports`` distinct name sets
    and have a Jaccard similarity of at least ``min_overlap``. A story is the successor of one at
    most ``max_gap_days`` earlier if they share at least two names and at least half of the
    smaller story's names.

    Returns one row per day and name in a story. ``arrival`` is the story's incoming transition:
    ``start``, ``merge``, ``split``, ``grow``, ``shrink`` or ``steady``. ``outcome`` is its outgoing
    transition: ``continues``, ``splits``, ``merges``, ``fades``, or ``open`` if the data ends
    too soon to tell. A ``thread`` is named after its first day and story.
    """
    # Count each name set once: reprints are not independent evidence of co-occurrence.
    reports = name_sets.withColumn("copies", lit(1))
    members = materialize(
        find_stories(build_graph(reports, min_reports, min_overlap, ["day"]))
    )
    stories = materialize(
        members.select("component", "day", "story", "story_size").distinct()
    )
    successors = materialize(_find_successors(members, max_gap_days))

    thread_ids = connected_components(successors).toDF("component", "chain")
    labelled = stories.join(thread_ids, "component", "left").withColumn(
        "chain", coalesce("chain", "component")
    )
    first_story = F.min(struct("day", "story"))
    threads = labelled.groupBy("chain").agg(
        concat_ws(" ", first_story["day"], first_story["story"]).alias("thread"),
        (date_diff(F.max("day"), F.min("day")) + 1).cast("long").alias("thread_days"),
    )
    is_recent = date_diff(name_sets.agg(F.max("day")).scalar(), "day") < max_gap_days
    timeline = _add_transitions(
        join_lookup(labelled, materialize(threads), ["chain"]), successors
    )
    timeline = timeline.withColumn(
        "outcome", coalesce("outcome", when(is_recent, "open").otherwise("fades"))
    )
    thread_cols = ["thread", "thread_days", "arrival", "outcome"]
    return join_lookup(
        members, materialize(timeline.select("component", *thread_cols)), ["component"]
    ).select(
        "day", "name", col("rows").alias("reports"), "story", "story_size", *thread_cols
    )


def _find_successors(members: DataFrame, max_gap_days: int) -> DataFrame:
    """Link stories ``a`` to their successors ``b`` by following each name to its next story."""
    story = struct("component", "story_size", "day")
    previous_story = lag(story).over(Window.partitionBy("name").orderBy("day"))
    shared_count = col("count")
    return (
        members.withColumn("earlier", previous_story)
        .filter(date_diff("day", "earlier.day") <= max_gap_days)
        .select("earlier.component", "earlier.story_size", "component", "story_size")
        .toDF("a", "a_size", "b", "b_size")
        .groupBy("a", "a_size", "b", "b_size")
        .count()
        .filter((shared_count >= 2) & (2 * shared_count >= least("a_size", "b_size")))
    )


def _add_transitions(stories: DataFrame, successors: DataFrame) -> DataFrame:
    """Add each story's ``arrival``, and its ``outcome`` if it has a successor."""
    out_degrees = successors.groupBy("a").agg(count("*").alias("sequels"))
    in_degrees = successors.groupBy("b").agg(count("*").alias("origins"))
    transitions = materialize(successors.join(out_degrees, "a").join(in_degrees, "b"))
    is_split = col("sequels") > 1
    is_merge = col("origins") > 1
    growth = expr("b_size - a_size")
    arrival = (
        when(is_merge, "merge")
        .when(is_split, "split")
        .when(growth > 0, "grow")
        .when(growth < 0, "shrink")
        .otherwise("steady")
    )
    outcome = when(is_split, "splits").when(is_merge, "merges").otherwise("continues")
    arrivals = transitions.select("b", arrival).distinct().toDF("component", "arrival")
    outcomes = transitions.select("a", outcome).distinct().toDF("component", "outcome")
    return (
        stories.join(arrivals, "component", "left")
        .join(outcomes, "component", "left")
        .fillna({"arrival": "start"})
    )
