"""Near-duplicate detection for embeddings using a sharded, robust-pruned proximity graph.

1. Identical vectors collapse into one node, which is assigned to its nearest centroids' shards.
2. Each shard's graph is built in one task, and adjacency lists are merged across shards.
3. Each node probes its own and the next nearest shards with a greedy search from the medoid, then
   expands outwards while it finds nodes in range. Matches are verified in double precision.
4. Recall is audited against brute force on a sample; if it is too low, the search is widened.
   Recall is stratified by degree so that high-degree nodes cannot mask misses on low-degree ones.

Large shards are hash-partitioned into parts, all of which are searched. Tasks return link counts
and a spanning forest, never the pairs. Links within a dense cluster of near duplicates (``crowd``)
are counted without pairwise comparison, so even a cluster with a third of all rows takes only
linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from presstally.llm.links import UnionFind, label_connected_components
from presstally.llm.pruned_graph import ShardGraph
from presstally.llm.tasks import (
    list_array,
    map_batches,
    map_cogroups,
    lengths_to_offsets,
    repartition_by_keys,
)
from presstally.llm.vector_routing import NO_DENSE_CLUSTER, ShardRouter
from presstally.llm.vectors import (
    as_matrix,
    replicate_to_blocks,
    is_finite,
    hash_to_block,
)
from presstally.operators.joins import join_lookup
from presstally.shipping import ship_library
from presstally.workspace import materialize, new_folder, scratch

_PART_KEY = ("shard", "crowd", "part")
_TILE_KEY = (*_PART_KEY, "lane")
_SEARCH_BATCH_SIZE = 512
_RANGE_BATCH_SIZE = 32

# Audited nodes are banded by the log of their degree in this base. Band 0 nodes are "sparse".
_BAND_BASE = 8

# Graph search uses single precision, so its threshold is lowered by this much to allow for rounding.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSettings:
    """Index and search parameters. None of them limits the number of links per vector."""

    shard_rows: int = 2_048
    """Target nodes per shard. Shards over twice this size are split into parts."""
    max_centres: int = 2_048
    """Maximum centroids in each of the router's two sets; its square bounds the shard count."""
    overlap: int = 2
    """Number of shards each node is assigned to."""
    probes: int = 4
    """Initial number of shards each node searches."""
    degree: int = 20
    beam: int = 24
    alpha: float = 1.2
    sample_values: int = 1 << 22
    """Maximum vector components sampled to fit the centroids, or audited per round."""
    audit_rows: int = 2_000
    """Initial number of nodes in the audit sample."""
    min_recall: float = 0.95
    audit_sparse_rows: int = 400
    """The audit sample grows until it has this many linked low-degree nodes, or all of them."""


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Group ``(vec_id, embedding)`` rows linked by a cosine similarity of at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of directly linked rows),
    ``component_id`` (smallest id in the connected component), ``kept`` (whether this row has that
    id) and the run's ``audited_recall``. No link is below the threshold. Vectors that are null,
    empty or zero, or have a null or non-finite component, are never linked; shorter vectors are
    zero-padded. Rows with identical vectors, including duplicate rows, are always linked. Rows
    with a null id are linked too, but are never kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = embeddings.sparkSession
    ship_library(spark)
    is_valid = is_finite("embedding") & exists("embedding", lambda x: x != 0)
    vec_id = col("vec_id").cast("long").alias("vec_id")
    valid_df = embeddings.filter(is_valid).select(
        vec_id, col("embedding").alias("vector")
    )
    # Join rows back to their nodes on a 96-bit hash to avoid shuffling the vectors again.
    hash_columns = {"draw": xxhash64("vector"), "check": F.hash("vector")}
    output_dir = new_folder(spark, "embedding-groups")
    with scratch(spark):
        nodes = materialize(
            valid_df.groupBy("vector")
            .agg(F.min("vec_id").alias("least"), count("*").alias("copies"))
            .withColumns(hash_columns)
            .withColumn("node", monotonically_increasing_id())
        )
        degrees, links, recall = _link_nodes(nodes, threshold, settings)
        labels = label_connected_components(nodes.drop("vector"), links)
        groups = materialize(labels.join(degrees, "node", "left"))
        hashed_df = valid_df.withColumns(hash_columns).drop("vector")
        linked_df = join_lookup(
            hashed_df, groups, [*hash_columns], counted_by="copies"
        ).select(
            "vec_id",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            col("group_least").alias("component_id"),
        )
        invalid_df = embeddings.filter(~is_valid).select(vec_id)
        invalid_df = invalid_df.withColumns(
            {"n_links": lit(0), "component_id": col("vec_id")}
        )
        is_kept = (col("vec_id") == col("component_id")).eqNullSafe(True)
        result = linked_df.union(invalid_df).withColumns(
            {"kept": is_kept, "audited_recall": lit(recall)}
        )
        return materialize(result, output_dir)


def _link_nodes(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, DataFrame, float]:
    """Return materialized ``(node, links)`` counts, spanning ``(a, b)`` links and audited recall."""
    spark = nodes.sparkSession
    num_nodes, width = nodes.agg(count("*"), F.max(size("vector"))).first()
    if not num_nodes:
        empty_df = nodes.select("node", "copies")
        return empty_df.toDF("node", "links"), empty_df.toDF("a", "b"), 1.0
    sample = _sample_nodes(nodes, num_nodes, max(1, settings.sample_values // width))
    num_shards = math.ceil(num_nodes * settings.overlap / settings.shard_rows)
    router = spark.sparkContext.broadcast(
        ShardRouter.fit(
            _NodeArrays(sample, width).unit, num_shards, settings.max_centres, threshold
        )
    )

    routed, shard_splits = _route_nodes(nodes, router, settings)
    ground_truth = _sample_ground_truth(routed, num_nodes, width, threshold, settings)
    adjacency = _build_merged_adjacency(routed, shard_splits, width, settings)
    while True:
        search_results = _search_links(
            routed, shard_splits, adjacency, width, threshold, settings.beam
        )
        link_counts = materialize(
            search_results.union(_link_within_dense_clusters(routed))
        )
        degrees = materialize(
            link_counts.groupBy("node").agg(F.sum("links").alias("links"))
        )
        recall = _estimate_recall(
            degrees, ground_truth, _link_within_dense_clusters(routed)
        )
        probes_all_shards = settings.probes >= router.value.shards
        is_exhausted = probes_all_shards and settings.beam >= 2 * settings.shard_rows
        if recall >= settings.min_recall or is_exhausted:
            links = (
                link_counts.filter("node != head").select("node", "head").toDF("a", "b")
            )
            return degrees, links, recall
        settings = replace(settings, probes=2 * settings.probes, beam=2 * settings.beam)
        routed, shard_splits = _route_nodes(nodes, router, settings)


def _sample_nodes(nodes: DataFrame, num_nodes: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` nodes by hash and return them in hash order."""
    hash_fraction = _hash_to_fraction(col("draw"))
    sample_df = (
        nodes.filter(hash_fraction * num_nodes <= 1.1 * sample_size + 30)
        .orderBy("draw")
        .limit(sample_size)
    )
    return sample_df.select("node", "draw", "copies", "vector").toArrow()


def _hash_to_fraction(hash_column: Column) -> Column:
    """Map a 64-bit hash to the range [0, 1]."""
    return (hash_column.cast("double") + 2.0**63) / 2.0**64


def _route_nodes(
    nodes: DataFrame, router: Broadcast, settings: GraphSettings
) -> tuple[DataFrame, DataFrame]:
    """Return materialized nodes with ``crowd``, ``probes`` and ``shards``, plus the shard splits.

    For each shard and dense cluster, the splits give the number of member partitions (``parts``)
    and query partitions (``lanes``).
    """

    def route_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = _rescale_vectors(vectors, router.value.coarse.shape[1])
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        closest = router.value.closest_shards(
            unit_vectors, max(settings.probes, settings.overlap)
        )
        probes = list_array(
            closest.ravel(), np.arange(0, closest.size + 1, closest.shape[1])
        )
        cluster_ids = router.value.crowd_of(unit_vectors)
        return pa.StructArray.from_arrays([cluster_ids, probes], ["crowd", "probes"])

    assigned = nodes.withColumn(
        "at", arrow_udf(route_vectors, "crowd long, probes array<long>")("vector")
    )
    routed = materialize(assigned.select("node", "draw", "copies", "vector", "at.*"))

    probe_count = col("visits")
    same_cluster_probes = when(col("crowd") != NO_DENSE_CLUSTER, probe_count).otherwise(
        0
    )
    num_queries = (
        F.sum(probe_count).over(Window.partitionBy("shard")) - same_cluster_probes
    )
    num_parts = ceil(
        count_if(col("turn") < settings.overlap) / (2 * settings.shard_rows)
    )
    shard_splits = materialize(
        routed.select("crowd", posexplode("probes").alias("turn", "shard"))
        .groupBy("shard", "crowd")
        .agg(num_parts.alias("parts"), count("*").alias("visits"))
        .withColumn("lanes", ceil(num_queries / (8 * settings.shard_rows)))
        .filter("parts > 0")
        .drop("visits")
    )
    return (
        routed.withColumn("shards", F.slice("probes", 1, settings.overlap)),
        shard_splits,
    )


def _assign_members_to_parts(routed: DataFrame, shard_splits: DataFrame) -> DataFrame:
    memberships = routed.withColumn("shard", explode("shards"))
    with_splits = join_lookup(memberships, shard_splits, ["shard", "crowd"])
    return with_splits.withColumn("part", hash_to_block(col("parts"), "draw", "shard"))


def _build_merged_adjacency(
    routed: DataFrame, shard_splits: DataFrame, width: int, settings: GraphSettings
) -> DataFrame:
    """Return materialized ``(node, neighbours)`` with up to ``overlap * degree`` neighbours each."""
    adjacency_lists = (
        repartition_by_keys(
            _assign_members_to_parts(routed.drop("probes"), shard_splits), *_PART_KEY
        )
        .groupBy(*_PART_KEY)
        .applyInArrow(
            lambda part: _build_part_graph(part, width, settings),
            "node long, neighbours array<long>",
        )
    )
    merged = array_sort(array_distinct(flatten(collect_list("neighbours"))))
    return materialize(adjacency_lists.groupBy("node").agg(merged.alias("neighbours")))


def _search_links(
    routed: DataFrame,
    shard_splits: DataFrame,
    adjacency: DataFrame,
    width: int,
    threshold: float,
    beam: int,
) -> DataFrame:
    """Return ``(node, links, head)``: each node's linked row count and local root, per tile."""
    shard_splits = shard_splits.filter("lanes > 0")
    members = _assign_members_to_parts(routed.join(adjacency, "node"), shard_splits)
    members = members.withColumn("lane", replicate_to_blocks(col("lanes")))
    probes = routed.drop("shards").select(
        "*", posexplode("probes").alias("turn", "shard")
    )
    searchers = (
        join_lookup(
            probes.withColumnRenamed("crowd", "own_crowd"), shard_splits, ["shard"]
        )
        .filter((col("crowd") == NO_DENSE_CLUSTER) | (col("crowd") != col("own_crowd")))
        .withColumns(
            {
                "lane": hash_to_block(col("lanes"), "draw"),
                "part": replicate_to_blocks(col("parts")),
            }
        )
    )
    search_fn = partial(_search_tile, width=width, threshold=threshold, beam=beam)
    return map_cogroups(
        searchers, members, _TILE_KEY, search_fn, "node long, links long, head long"
    )


def _link_within_dense_clusters(routed: DataFrame) -> DataFrame:
    """Return ``(node, links, head)`` for links within dense clusters (few enough to broadcast)."""
    members = routed.filter(col("crowd") != NO_DENSE_CLUSTER)
    cluster_stats = members.groupBy("crowd").agg(F.sum("copies"), F.min("node"))
    return members.join(
        broadcast(cluster_stats.toDF("crowd", "rows", "head")), "crowd"
    ).select("node", (col("rows") - col("copies")).alias("links"), "head")


def _sample_ground_truth(
    routed: DataFrame,
    num_nodes: int,
    width: int,
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Return materialized ``(node, true_links, neighbours)`` for the audit sample's linked nodes."""
    # Rehash to avoid bias: nodes used to fit the centroids are easier to find than others.
    sample_position = _hash_to_fraction(xxhash64("draw")) * num_nodes
    is_eligible = (sample_position < settings.audit_rows) | (
        col("crowd") == NO_DENSE_CLUSTER
    )
    nodes = routed.drop("crowd", "probes", "shards")
    start, ground_truth = 0, None
    while True:
        end = start + max(
            1, min(max(start, settings.audit_rows), settings.sample_values // width)
        )
        sample_df = routed.filter(
            is_eligible & (sample_position >= start) & (sample_position < end)
        )
        audited = routed.sparkSession.sparkContext.broadcast(
            _NodeArrays(sample_df.toArrow(), width)
        )
        counts = _count_by_brute_force(nodes, audited, threshold)
        ground_truth = materialize(
            counts if ground_truth is None else ground_truth.union(counts)
        )
        audited.destroy()
        num_sparse = ground_truth.filter(col("neighbours") < _BAND_BASE).count()
        if end > num_nodes or (
            end >= settings.audit_rows and num_sparse >= settings.audit_sparse_rows
        ):
            return ground_truth
        start = end


def _count_by_brute_force(
    nodes: DataFrame, audited: Broadcast, threshold: float
) -> DataFrame:
    """Count rows (``true_links``) and nodes (``neighbours``) linked to each audited node, if any."""
    count_fn = partial(_audit_batch, audited, threshold)
    return (
        map_batches(nodes, count_fn, "node long, links long, neighbours long")
        .groupBy("node")
        .agg(
            F.sum("links").alias("true_links"), F.sum("neighbours").alias("neighbours")
        )
    )


def _estimate_recall(
    degrees: DataFrame, ground_truth: DataFrame, cluster_links: DataFrame
) -> float:
    """Return the lowest micro- or macro-averaged recall across the degree bands.

    Links within dense clusters are never searched for, so they are excluded from both the found
    and the expected counts.
    """
    cluster_link_count = zeroifnull("given")
    audit_counts = (
        ground_truth.join(degrees, "node", "left")
        .join(cluster_links.select("node", col("links").alias("given")), "node", "left")
        .withColumns(
            {
                "found": zeroifnull("links") - cluster_link_count,
                "due": col("true_links") - cluster_link_count,
            }
        )
        .filter("due > 0")
    )
    recall = least(F.sum("found") / F.sum("due"), avg(col("found") / col("due")))
    bands = audit_counts.groupBy(floor(log(float(_BAND_BASE), "neighbours")))
    worst_recall = bands.agg(recall.alias("share")).agg(F.min("share")).first()[0]
    # No bands means every node outside the dense clusters was audited and none has a link to miss.
    return 1.0 if worst_recall is None else worst_recall


class _NodeArrays:
    """A batch of nodes with its columns converted to NumPy arrays."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, width: int):
        self.node, self.draw, self.copies = (
            rows[name].to_numpy() for name in ("node", "draw", "copies")
        )
        self.exact = _rescale_vectors(rows["vector"], width)
        self.length = np.linalg.norm(self.exact, axis=1)
        self.unit = (self.exact / self.length[:, None]).astype(np.float32)

    def cosines(
        self,
        indices: np.ndarray | slice,
        other: _NodeArrays,
        other_indices: np.ndarray | slice,
    ) -> np.ndarray:
        """Return double-precision cosines between the selected nodes of ``self`` and ``other``."""
        dot_products = self.exact[indices] @ other.exact[other_indices].T
        return dot_products / np.outer(
            self.length[indices], other.length[other_indices]
        )


def _rescale_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two so squaring cannot overflow."""
    matrix = as_matrix(vectors, width, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _audit_batch(
    audited: Broadcast, threshold: float, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    sample = audited.value
    points = _NodeArrays(batch, sample.exact.shape[1])
    link_counts, neighbour_counts = np.zeros((2, len(sample.node)), np.int64)
    for starts in product(
        range(0, len(link_counts), _SEARCH_BATCH_SIZE),
        range(0, len(batch), _SEARCH_BATCH_SIZE),
    ):
        sample_slice, batch_slice = (
            slice(start, start + _SEARCH_BATCH_SIZE) for start in starts
        )
        is_linked = sample.cosines(sample_slice, points, batch_slice) >= threshold
        is_linked &= sample.node[sample_slice, None] != points.node[batch_slice]
        link_counts[sample_slice] += is_linked @ points.copies[batch_slice]
        neighbour_counts[sample_slice] += is_linked.sum(axis=1)
    counts = pa.record_batch(
        {"node": sample.node, "links": link_counts, "neighbours": neighbour_counts}
    )
    yield counts.filter(link_counts > 0)


def _build_part_graph(rows: pa.Table, width: int, settings: GraphSettings) -> pa.Table:
    points = _NodeArrays(rows.sort_by("draw"), width)
    graph = ShardGraph.build(
        points.unit, settings.degree, settings.beam, settings.alpha
    )
    is_edge = graph.edges < graph.size
    neighbours = list_array(
        points.node[graph.edges[is_edge]], lengths_to_offsets(is_edge.sum(axis=1))
    )
    return pa.table({"node": points.node, "neighbours": neighbours})


def _search_tile(
    searchers: pa.Table, members: pa.Table, width: int, threshold: float, beam: int
) -> pa.Table:
    if not (len(searchers) and len(members)):
        return pa.table(dict.fromkeys(["node", "links", "head"], np.empty(0, np.int64)))
    members = members.sort_by("draw")
    query_points = _NodeArrays(searchers, width)
    member_points = _NodeArrays(members, width)
    member_shards, member_probes, query_probes = (
        as_matrix(shard_lists, len(shard_lists[0]), np.int32)
        for shard_lists in (members["shards"], members["probes"], searchers["probes"])
    )
    query_shards = query_probes[:, : member_shards.shape[1]]
    prior_probes = np.where(
        np.arange(query_probes.shape[1]) < searchers["turn"].to_numpy()[:, None],
        query_probes,
        -1,
    )

    node_ids, positions = np.unique(
        np.concatenate([query_points.node, member_points.node]), return_inverse=True
    )
    query_positions, member_positions = np.split(positions, [len(searchers)])
    link_counts = np.zeros(len(node_ids), np.int64)
    forest = UnionFind(len(node_ids))
    for queries, hits in _range_search_batches(
        searchers,
        query_points,
        members,
        member_points,
        threshold - _ROUNDING_TOLERANCE,
        beam,
    ):
        is_linked = query_points.cosines(queries, member_points, hits) >= threshold
        left = query_positions[queries]
        right = member_positions[hits]
        rows, columns = np.nonzero(
            is_linked & (forest.roots[left, None] != forest.roots[right])
        )
        forest.unite(left[rows], right[columns])

        # Count each pair once, in the first probed shard that contains the other node. The node
        # that sorts first counts it, unless it probes none of the other's shards; then the other does.
        query_hash = query_points.draw[queries, None]
        member_hash = member_points.draw[hits]
        sorts_first = (query_hash < member_hash) | (
            (query_hash == member_hash)
            & (query_points.node[queries, None] < member_points.node[hits])
        )
        is_linked &= sorts_first | ~_shards_overlap(
            query_shards[queries], member_probes[hits]
        )
        is_linked &= ~_shards_overlap(prior_probes[queries], member_shards[hits])
        link_counts[left] += is_linked @ member_points.copies[hits]
        link_counts[right] += query_points.copies[queries] @ is_linked
    root_ids = node_ids[forest.roots]
    result = pa.table({"node": node_ids, "links": link_counts, "head": root_ids})
    return result.filter((link_counts > 0) | (root_ids != node_ids))


def _shards_overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a pairwise mask of which shard lists in ``left`` intersect those in ``right``."""
    overlaps = np.zeros((len(left), len(right)), bool)
    for left_shards, right_shards in product(left.T, right.T):
        overlaps |= left_shards[:, None] == right_shards
    return overlaps


def _range_search_batches(
    searchers: pa.Table,
    query_points: _NodeArrays,
    members: pa.Table,
    member_points: _NodeArrays,
    min_similarity: float,
    beam: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices with the indices of members found in range of any of them."""

    def get_member_indices(node_ids: pa.Array) -> np.ndarray:
        return pc.index_in(node_ids, members["node"]).fill_null(len(members)).to_numpy()

    # Edges leaving the tile become padding; their targets are searched in their own shards.
    adjacency_lists = members["neighbours"].combine_chunks()
    lengths = adjacency_lists.value_lengths().to_numpy()
    edges = np.full((len(members), lengths.max() + 1), len(members))
    edges[np.arange(edges.shape[1]) < lengths[:, None]] = get_member_indices(
        adjacency_lists.flatten()
    )
    graph = ShardGraph(member_points.unit, edges)
    self_indices = get_member_indices(searchers["node"])
    for start in range(0, len(searchers), _SEARCH_BATCH_SIZE):
        batch_slice = slice(start, start + _SEARCH_BATCH_SIZE)
        candidates, similarities = graph.search(
            query_points.unit[batch_slice],
            min(beam, graph.size + 1),
            self_indices[batch_slice],
        )
        in_range = (similarities >= min_similarity) & (
            candidates != self_indices[batch_slice, None]
        )
        matched_queries = np.flatnonzero(in_range.any(axis=1))
        for chunk_start in range(0, len(matched_queries), _RANGE_BATCH_SIZE):
            chunk = matched_queries[chunk_start : chunk_start + _RANGE_BATCH_SIZE]
            queries = start + chunk
            hits = candidates[chunk][in_range[chunk]]
            yield queries, graph.expand_range(
                query_points.unit[queries], hits, min_similarity
            )
