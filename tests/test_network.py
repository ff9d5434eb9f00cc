import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from presstally.network import communities, pairs
from tests.builders import archive, article, collect_sorted, table
from tests.plans import watch_writes


def test_duplicate_entries_are_counted_without_enumerating_pairs(spark):
    articles = archive(spark, [article(allnames=";".join(["Ada,7", "Bo,7"] * 25_000))])
    assert collect_sorted(pairs.count_nearby_pairs(articles)) == [
        ("Ada", "Bo", 625_000_000, 0)
    ]


def test_splitting_long_lists_counts_each_nearby_pair_once(spark):
    rng = random.Random(1)
    mention_lists = [
        [(f"n{rng.randrange(9)}", rng.randrange(text_length)) for _ in range(size)]
        for size, text_length in [
            (3, 50),
            (64, 9_000),
            (65, 9_000),
            (128, 99_999),
            (400, 40),
            (500, 900),
        ]
    ]
    rows = [
        article(allnames=";".join(f"{name},{offset}" for name, offset in mentions))
        for mentions in mention_lists
    ]
    distances = defaultdict(list)
    for mentions in mention_lists:
        for (name_a, offset_a), (name_b, offset_b) in combinations(sorted(mentions), 2):
            if name_a != name_b and abs(offset_a - offset_b) <= 100:
                distances[name_a, name_b].append(abs(offset_a - offset_b))
    assert collect_sorted(pairs.count_nearby_pairs(archive(spark, rows))) == sorted(
        (*pair, len(values), min(values)) for pair, values in distances.items()
    )


def test_communities_reach_near_optimal_modularity_on_ring_graph(spark):
    size = 2_000
    nodes = random.Random(2).sample(range(size), size)
    ring = [(src, dst, 1) for src, dst in zip(nodes, nodes[1:] + nodes[:1])]
    edges = table(spark, "a long, b long, weight long", ring)
    labels = dict(communities.partition_by_modularity(edges, tolerance=0.005).collect())
    internal_fraction = sum(labels[src] == labels[dst] for src, dst, _ in ring) / size
    expected_fraction = sum(
        (count / size) ** 2 for count in Counter(labels.values()).values()
    )
    # The optimal partition of an n-node ring has sqrt(n) arcs of sqrt(n) nodes each.
    assert internal_fraction - expected_fraction >= 1 - 2 / size**0.5 - 0.01


def test_large_graph_computes_hot_keys_once_for_all_sweeps(spark, as_if_large):
    cliques = [range(0, 5), range(5, 10)]
    clique_edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges = table(
        spark, "a long, b long, weight long", [(*p, 2) for p in [*clique_edges, (0, 5)]]
    )
    with watch_writes(lambda df: df.columns) as written_columns:
        labels, _ = communities._move_nodes(
            edges, None, communities.FIRST_SWEEPS, 1.0, 1e-3
        )
    result = dict(collect_sorted(labels))
    assert [len({result[node] for node in group}) for group in [*cliques, result]] == [
        1,
        1,
        2,
    ]
    assert written_columns.count(["id", "_lanes"]) == 1
