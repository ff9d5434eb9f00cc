import math

import numpy as np
import pyarrow as pa
import pytest

from presstally.llm import queries
from presstally.llm.embedding_dedup import GraphSettings, _search_tile, embedding_groups
from presstally.llm.pruned_graph import ShardGraph
from presstally.llm.vector_routing import NO_DENSE_CLUSTER, ShardRouter
from tests.llm.helpers import reference_components, collect_sorted, sort_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def perturb_vectors(
    rng: np.random.Generator, vectors: np.ndarray, low: float, high: float
) -> np.ndarray:
    """Return a perturbed copy of each unit vector, with cosine similarity between ``low`` and ``high``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    cosine = rng.uniform(low, high, (len(vectors), 1))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def compare_with_exact(spark, vectors: np.ndarray, settings: GraphSettings):
    """Validate the approximate search against an exact search.

    Return the approximate and exact link counts per vector, and the result rows.
    """
    embeddings = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    rows = sorted(embedding_groups(embeddings, 0.9, settings).collect())
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    approx_counts = np.array([row.n_links for row in rows])
    assert (
        approx_counts <= adjacency.sum(axis=1)
    ).all() and approx_counts.sum() % 2 == 0
    assert all(components[row.component_id] == components[row.vec_id] for row in rows)
    assert np.mean([row.component_id == components[row.vec_id] for row in rows]) >= 0.95
    return approx_counts, adjacency.sum(axis=1), rows


def test_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(3_000, 64)))
    vectors = np.vstack([base, perturb_vectors(rng, base[:900], 0.89, 0.92)])
    vectors *= rng.lognormal(size=(len(vectors), 1))
    approx_counts, exact_counts, rows = compare_with_exact(
        spark, vectors, GraphSettings(shard_rows=500)
    )
    assert approx_counts.sum() / exact_counts.sum() >= 0.95
    assert rows[0].audited_recall == pytest.approx(
        approx_counts.sum() / exact_counts.sum(), abs=0.02
    )


def test_query_finds_injected_near_duplicates(spark, sample_dir, tmp_path):
    originals = queries.read_table(spark, sample_dir, "embeddings")
    perturb_expr = "transform(embedding, x -> float(3 * x + 0.01))"
    duplicates = originals.filter("vec_id < 40").selectExpr(
        "vec_id + 10000", perturb_expr, "label + 1"
    )
    originals.union(duplicates).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = collect_sorted(queries.near_duplicate_embeddings(spark, str(tmp_path)))
    assert len(actual) == originals.count() + 40
    for vec_id, *result in actual:
        assert result == [vec_id % 10_000 < 40, vec_id % 10_000, vec_id < 10_000, 1.0]


def test_audit_widens_search_when_recall_is_low(spark):
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(500, 32)))
    vectors = np.vstack([base, perturb_vectors(rng, base, 0.9, 0.92)])
    narrow_settings = {"shard_rows": 100, "overlap": 1, "probes": 1, "beam": 8}
    embeddings = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    baseline = embedding_groups(
        embeddings, 0.9, GraphSettings(**narrow_settings, min_recall=0)
    )
    assert baseline.first().audited_recall < 0.9
    approx_counts, exact_counts, _ = compare_with_exact(
        spark, vectors, GraphSettings(**narrow_settings)
    )
    assert approx_counts.sum() / exact_counts.sum() >= 0.95


@pytest.mark.parametrize(
    ("crowd_rows", "audit_rows"),
    [(3_000, 2_000), (0, 4)],
    ids=["beside a tight crowd", "missed by the first sample"],
)
def test_rare_pairs_meet_recall_target(spark, crowd_rows, audit_rows):
    rng = np.random.default_rng(6)
    base = unit(rng.normal(size=(1_200, 32)))
    neighbours = perturb_vectors(rng, base[:40], 0.9, 0.92)
    dense_cluster = perturb_vectors(rng, np.tile(base[-1], (crowd_rows, 1)), 0.999, 1)
    embeddings = table(
        spark,
        enumerate(np.vstack([neighbours, base, dense_cluster]).tolist()),
        VECTORS_SCHEMA,
    )
    narrow_settings = GraphSettings(
        shard_rows=150, overlap=1, probes=1, audit_rows=audit_rows
    )
    pair_rows = (
        embedding_groups(embeddings, 0.9, narrow_settings)
        .filter("vec_id < 80")
        .collect()
    )
    recall = np.mean(
        [(row.n_links, row.component_id) == (1, row.vec_id % 40) for row in pair_rows]
    )
    assert recall >= pair_rows[0].audited_recall >= 0.95


@pytest.mark.parametrize(
    ("earlier_probes", "counted_by"),
    [([0, 2], 2), ([0, 1], 1)],
    ids=["only the later node finds it", "both nodes find it"],
)
def test_pair_is_linked_from_either_node_and_counted_once(earlier_probes, counted_by):
    def make_node(node_id: int, probes: list[int]) -> pa.Table:
        point = {
            "node": node_id,
            "draw": node_id,
            "copies": 10 * node_id,
            "vector": [9.0, node_id],
        }
        routing = {
            "probes": probes,
            "shards": probes[:1],
            "turn": 1,
            "neighbours": [node_id],
        }
        return pa.Table.from_pylist([point | routing])

    nodes = {1: make_node(1, earlier_probes), 2: make_node(2, [1, 0])}
    for query_id in {2, counted_by}:
        rows = _search_tile(nodes[query_id], nodes[3 - query_id], 2, 0.9, 4).to_pylist()
        assert (2, 1) in [(row["node"], row["head"]) for row in rows]
        link_counts = {row["node"]: row["links"] for row in rows if row["links"]}
        assert link_counts == ({1: 20, 2: 10} if query_id == counted_by else {})


def test_clusters_larger_than_one_task_keep_all_links(spark, as_if_large):
    rng = np.random.default_rng(3)
    base = unit(rng.normal(size=(600, 48)))
    dense_cluster = perturb_vectors(rng, np.tile(base[0], (700, 1)), 0.999, 1)
    border = perturb_vectors(rng, np.tile(base[0], (20, 1)), 0.92, 0.97)
    loose_cluster = perturb_vectors(rng, np.tile(base[2], (400, 1)), 0.955, 0.97)
    vectors = np.vstack(
        [
            base,
            dense_cluster,
            border,
            loose_cluster,
            np.tile(base[1], (100, 1)),
            dense_cluster[:50],
        ]
    )
    approx_counts, exact_counts, _ = compare_with_exact(
        spark, vectors, GraphSettings(shard_rows=80, max_centres=2)
    )
    assert approx_counts.tolist() == exact_counts.tolist()


def test_counts_dense_cluster_links_without_all_pairs_comparison(spark):
    noise_expr = "transform(sequence(1, 8), axis -> 1 + hash(id, axis) / 1e11)"
    dense_cluster = spark.range(45_000).selectExpr(
        "id AS vec_id", f"{noise_expr} AS embedding"
    )
    actual = embedding_groups(dense_cluster).groupBy("n_links", "component_id").count()
    assert collect_sorted(actual) == [(44_999, 0, 45_000)]


def test_two_small_codebooks_produce_balanced_shards_that_colocate_neighbours():
    rng = np.random.default_rng(5)
    vectors = unit(rng.normal(size=(8_000, 32)))
    router = ShardRouter.fit(vectors, shards=100, max_centres=10, threshold=0.9)
    assignments = router.closest_shards(vectors, 2)
    assert router.shards == 100 and np.bincount(assignments[:, 0]).max() < 2 * 80
    probes = router.closest_shards(perturb_vectors(rng, vectors, 0.9, 0.95), 4)
    assert (probes[:, :, None] == assignments[:, None]).any(axis=(1, 2)).mean() > 0.85
    assert set(router.crowd_of(vectors)) == {NO_DENSE_CLUSTER}


def test_handles_edge_case_rows(spark, with_clashing_columns):
    cases = [
        ((5, [1.0, 0.0]), 5, 3, False),
        ((5, [1.0, 0.0]), 5, 3, False),
        ((3, [1e300, 1e299]), 5, 3, True),
        ((4, [1e-300]), 5, 3, False),
        ((6, [1.0, -0.0]), 5, 3, False),
        ((None, [2.0, 0.1]), 5, 3, False),
        ((7, [-1.0, 0.0]), 0, 7, True),
        ((None, [0.0, 1.0]), 0, None, False),
        *(
            ((vec_id, vector), 0, vec_id, True)
            for vec_id, vector in enumerate(
                2
                * [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]],
                10,
            )
        ),
    ]
    embeddings = with_clashing_columns(
        table(spark, [row for row, *_ in cases], VECTORS_SCHEMA)
    )
    assert collect_sorted(
        embedding_groups(embeddings).drop("audited_recall")
    ) == sort_rows((vec_id, *expected) for (vec_id, _), *expected in cases)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_and_single_row_inputs_have_no_links(spark, rows):
    expected = [(vec_id, 0, vec_id, True, 1.0) for vec_id, _ in rows]
    assert (
        collect_sorted(embedding_groups(table(spark, rows, VECTORS_SCHEMA))) == expected
    )


@pytest.mark.parametrize("seed", range(8))
def test_pruned_graph_is_sparse_and_all_nodes_are_reachable_from_medoids(seed):
    angles = np.random.default_rng(seed).permutation(400) * 2 * np.pi / 400
    circle = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    graph = ShardGraph.build(circle, degree=16, beam=16, alpha=1.2)
    assert (graph.edges < graph.size).sum(axis=1).mean() < 8
    visited, similarities = graph.search(circle, 4, own_nodes=np.full(400, graph.size))
    assert visited[np.arange(400), similarities.argmax(axis=1)].tolist() == list(
        range(400)
    )
