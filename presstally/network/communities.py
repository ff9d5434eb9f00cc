"""Community detection on names using a parallel Louvain method (Blondel et al., 2008).

Each name joins the community where its edge weight most exceeds the weight expected by chance,
given the strength of both. This keeps highly connected hubs from collapsing the graph into one
community, as they would with connected components or plain label propagation.
"""

from __future__ import annotations

from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from presstally.network.casts import members
from presstally.network.graph import build_graph
from presstally.operators.components import symmetrize_edges, relabel_edges
from presstally.operators.joins import (
    SaltPlan,
    join_lookup,
    bloom_prefilter,
    repeated_join,
    rows_fit_broadcast,
)
from presstally.operators.ranking import mode_per_key
from presstally.workspace import materialize, new_folder, scratch

# Move modes for each phase, as (first sweep, later sweeps). Updates are synchronous, so two
# singletons would just swap labels. Sweeps that start from singletons therefore only allow moves
# to larger communities.
TO_LARGER, ANYWHERE = "to larger", "anywhere"
FIRST_SWEEPS = (TO_LARGER, ANYWHERE)
MERGING_SWEEPS = (TO_LARGER, TO_LARGER)
FINAL_SWEEPS = (ANYWHERE, ANYWHERE)

# Convergence threshold: sweeps and levels continue while the modularity gain exceeds this value.
TOLERANCE = 1e-3


def find_communities(
    name_sets: DataFrame, resolution: float = 1.0, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each name's ``community``, named after its most frequent member, and its size.

    Louvain runs on the ``core`` names, which co-occur with another name in at least two distinct
    name sets; duplicate articles add no edge weight. The remaining names inherit a community from
    the articles that mention them.
    """
    graph = build_graph(name_sets.withColumn("copies", lit(1)))
    edges = graph.links.select("a", "b", col("together").alias("weight"))
    core_labels = partition_by_modularity(edges, resolution, tolerance).join(
        graph.nodes, "id"
    )
    assignments = materialize(
        _propagate_core_labels(
            name_sets, materialize(core_labels.select("name", "label"))
        )
    )
    communities = assignments.groupBy("label").agg(
        F.min(struct(-col("name_rows"), "name"))["name"].alias("community"),
        count("*").alias("community_size"),
    )
    return join_lookup(assignments, materialize(communities), ["label"]).select(
        "name", "community", "community_size", "name_rows", "core"
    )


def partition_by_modularity(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``(id, label)`` community assignments for materialized ``(a, b, weight)`` edges.

    Each level contracts the previous level's communities into single nodes and moves them, until
    the modularity gain is at most ``tolerance``. A final refinement phase moves individual nodes.
    A higher ``resolution`` gives smaller communities.
    """
    output_path = new_folder(edges.sparkSession, "communities")
    with scratch(edges.sparkSession):
        coarse_edges = edges
        labels, gain = _move_nodes(edges, None, FIRST_SWEEPS, resolution, tolerance)
        level_labels = labels
        while gain > tolerance:
            grouped_edges = relabel_edges(coarse_edges, level_labels).groupBy("a", "b")
            coarse_edges = materialize(
                grouped_edges.agg(F.sum("weight").alias("weight"))
            )
            level_labels, gain = _move_nodes(
                coarse_edges, None, MERGING_SWEEPS, resolution, tolerance
            )
            relabelled = join_lookup(
                labels, level_labels.toDF("label", "moved"), ["label"]
            )
            labels = materialize(relabelled.select("id", col("moved").alias("label")))
        labels, _ = _move_nodes(edges, labels, FINAL_SWEEPS, resolution, tolerance)
        return materialize(labels, output_path)


def _move_nodes(
    edges: DataFrame,
    labels: DataFrame | None,
    sweep_modes: tuple[str, str],
    resolution: float,
    tolerance: float,
) -> tuple[DataFrame, float]:
    """Run the Louvain local moving phase and return the best labels and their modularity gain.

    Starts from ``labels``, or from singleton communities if ``labels`` is None.
    """
    arcs = symmetrize_edges(edges, "weight")
    nodes = arcs.groupBy("id").agg(F.sum("weight").alias("strength"))
    nodes = (
        nodes.withColumn("label", col("id"))
        if labels is None
        else nodes.join(labels, "id")
    )
    nodes = materialize(nodes)
    num_nodes, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
    can_broadcast = rows_fit_broadcast(edges.sparkSession, num_nodes, 4)
    # Under the null model, the expected weight between two communities is this factor times the
    # product of their strengths.
    null_model_scale = resolution / (total_strength or 1)
    salt_plan = None if can_broadcast else SaltPlan(arcs, ["id"])
    history: list[tuple[float, DataFrame]] = []

    with repeated_join(
        arcs.filter("id != neighbour"), "neighbour", small=can_broadcast
    ) as join_arcs:
        for sweep_mode in chain(sweep_modes, repeat(sweep_modes[-1])):
            volumes = nodes.groupBy("label").agg(F.sum("strength").alias("volume"))
            node_state = materialize(
                join_lookup(nodes, volumes, ["label"], small=can_broadcast)
            )
            targets = node_state.select("id", "label", "volume").toDF(
                "id", "target", "target_volume"
            )
            # A node's current community is always a candidate, even if it has no edge into it.
            target_weights = (
                join_arcs(targets.withColumnRenamed("id", "neighbour"))
                .drop("neighbour")
                .unionByName(targets.withColumn("weight", lit(0)))
            )
            proposals = materialize(
                _best_moves(
                    _candidate_moves(target_weights, node_state, salt_plan),
                    sweep_mode,
                    null_model_scale,
                )
            )
            # The normalized sum of the ``staying`` gains equals the modularity, up to a constant.
            totals = proposals.agg(F.sum("staying"), 2 * F.sum("advantage")).first()
            quality, estimated_gain = (
                (value or 0) / (total_strength or 1) for value in totals
            )
            converged = bool(history) and quality - history[-1][0] <= tolerance
            history.append((quality, nodes))
            if converged or estimated_gain <= tolerance:
                break
            nodes = _accept_moves(proposals, null_model_scale, can_broadcast)
            if not can_broadcast:
                nodes = materialize(nodes)
    quality, nodes = max(history, key=lambda entry: entry[0])
    return nodes.select("id", "label"), quality - history[0][0]


def _candidate_moves(
    target_weights: DataFrame, node_state: DataFrame, salt_plan: SaltPlan | None
) -> DataFrame:
    """Sum each node's edge ``weight`` per ``target`` community and join with ``node_state``.

    Without a ``salt_plan``, ``node_state`` is broadcast. With one, the aggregation and the salted
    join share a single shuffle.
    """
    target_columns = ["target", "target_volume"]
    total_weight = F.sum("weight").alias("weight")
    if salt_plan is None:
        return (
            target_weights.groupBy("id", *target_columns)
            .agg(total_weight)
            .join(broadcast(node_state), "id")
        )
    join_keys = salt_plan.join_keys
    aggregated = (
        salt_plan.deal(target_weights, by=["target"])
        .repartition(*join_keys)
        .groupBy(*join_keys, *target_columns)
        .agg(total_weight)
    )
    return aggregated.join(salt_plan.copy(node_state).hint("merge"), join_keys)


def _best_moves(
    candidates: DataFrame, sweep_mode: str, null_model_scale: float
) -> DataFrame:
    """Select each node's best ``target`` community.

    ``advantage`` is the gain over staying in the current community, assuming no other node moves.
    """
    strength = col("strength")
    is_current = col("target") == col("label")
    volume_without_node = col("target_volume") - when(is_current, strength).otherwise(0)
    gain = col("weight") - null_model_scale * strength * volume_without_node
    if sweep_mode == TO_LARGER:
        candidates = candidates.filter(
            array("target_volume", "target") >= array("volume", "label")
        )
    current_gain = F.max(when(is_current, gain))
    return candidates.groupBy("id").agg(
        F.max(strength).alias("strength"),
        F.max("label").alias("label"),
        F.max(struct(gain, "target"))["target"].alias("target"),
        current_gain.alias("staying"),
        (F.max(gain) - current_gain).alias("advantage"),
    )


def _accept_moves(
    proposals: DataFrame, null_model_scale: float, can_broadcast: bool
) -> DataFrame:
    """Apply the moves whose gain covers the penalty for concurrent moves into the same community.

    Without this check, unrelated groups would all merge into a hub's community in one sweep. The
    highest-gain move into each community is always accepted.
    """
    strength = col("strength")
    advantage = col("advantage")
    target_stats = (
        proposals.filter("target != label")
        .groupBy("target")
        .agg(
            F.sum(strength).alias("inflow"),
            F.max(struct(advantage, "id"))["id"].alias("best"),
        )
    )
    penalty = null_model_scale * strength * (col("inflow") - strength) / 2
    is_accepted = (advantage >= penalty) | (col("id") == col("best"))
    label = when(is_accepted, col("target")).otherwise(col("label")).alias("label")
    proposals_with_stats = join_lookup(
        proposals, target_stats, ["target"], "left", small=can_broadcast
    )
    return proposals_with_stats.select("id", strength, label)


def _propagate_core_labels(name_sets: DataFrame, core_labels: DataFrame) -> DataFrame:
    """Propagate community labels from core names to the remaining names.

    Each name set takes the most common label of its core names, and each non-core name takes the
    most common label of its name sets. A name set with no core names forms its own community with
    a negative label, which a name takes only if no core label is available.
    """
    fallback_label = xxhash64("names").bitwiseOR(lit(-(2**63)))
    labelled = members(
        name_sets.withColumn("own_label", fallback_label), "own_label"
    ).drop("position")
    labelled = materialize(join_lookup(labelled, core_labels, ["name"], "left"))
    non_core = labelled.filter(col("label").isNull())
    name_set_labels = mode_per_key(
        bloom_prefilter(labelled, non_core, ["cast"]), "cast", "label"
    )
    votes = (
        non_core.join(name_set_labels.toDF("cast", "setting"), "cast", "left")
        .unionByName(labelled.dropna(subset="label"), allowMissingColumns=True)
        .groupBy("name", coalesce("label", "setting", "own_label").alias("label"))
        .agg(F.sum("copies").alias("rows"), (count("label") > 0).alias("core"))
    )
    return votes.groupBy("name").agg(
        F.max(struct(col("label") >= 0, "rows", "label"))["label"].alias("label"),
        F.sum("rows").alias("name_rows"),
        bool_or("core").alias("core"),
    )
