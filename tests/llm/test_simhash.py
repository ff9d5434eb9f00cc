import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from presstally.llm import queries
from presstally.llm.links import UnionFind, label_connected_components
from presstally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_simhash_groups,
    find_spanning_links,
)
from presstally.workspace import materialize
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    reference_components,
    random_text,
    collect_sorted,
    table,
)
from tests.plans import executed_plan, watch_writes


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(s).encode(), seed=42).intdigest():064b}"
        for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@given(st.text("aAbÉé \t\n\x0b\x1c\xa0\x85😀", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"word " * 200_000) == fingerprint(b"word word word")


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(3, 4_096), (3, 12), (4, 60), (1, 4_096)]
)
def test_spanning_links_match_brute_force_components(spark, max_distance, cell_size):
    rng, fingerprints = random.Random(max_distance), {0, -1, -(2**63)}
    for flippable_bits in (
        range(64),
        range(64),
        range(20, 44),
        range(10),
        range(52, 64),
    ):
        cluster = [rng.getrandbits(64)]
        for _ in range(120):
            flip_mask = sum(
                1 << bit for bit in rng.sample(flippable_bits, rng.randint(1, 6))
            )
            cluster.append(rng.choice(cluster) ^ flip_mask)
        fingerprints |= {value - 2**63 for value in cluster}
    nodes = table(spark, [(value,) for value in fingerprints], "node long")
    links = collect_sorted(find_spanning_links(nodes, max_distance, cell_size))
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_components(fingerprints, links) == reference_components(
        fingerprints, similar_pairs
    )


def test_dense_fingerprint_cluster_produces_sparse_links(spark, as_if_large):
    links = collect_sorted(find_spanning_links(spark.range(2**12), cell_size=1_000))
    assert set(reference_components(range(2**12), links).values()) == {0}
    assert len(links) < 20 * 2**12


def test_query_matches_brute_force(spark, sample_dir, tmp_path):
    docs = collect_sorted(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    docs += [(-1 - doc_id, f"Edited: {text}") for doc_id, text in docs[:100]]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    hashes = {doc_id: reference_fingerprint(text or "") for doc_id, text in docs}
    similar_pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if hamming_distance(hashes[a], hashes[b]) <= 3
    ]
    components = reference_components(hashes, similar_pairs)
    assert any(hashes[a] != hashes[b] for a, b in similar_pairs)
    assert collect_sorted(
        queries.near_duplicate_documents(spark, str(tmp_path))
    ) == sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in hashes.items()
    )


def test_keeps_exactly_one_row_per_duplicate_group(
    spark, as_if_large, with_clashing_columns
):
    rng = random.Random(5)
    first, second, third, fourth = (random_text(rng) for _ in range(4))
    rows = [
        (2, first),
        (2, first),
        (None, first),
        (3, second),
        (3, third),
        (None, fourth),
    ]
    rows += [(None, fourth), (5, None), (6, ""), (7, " \n")]
    rows += [(doc_id, first.upper()) for doc_id in range(10, 80)]
    deduped = drop_near_duplicates(with_clashing_columns(table(spark, rows)))
    expected = [
        (2, first),
        *sorted([(3, second), (3, third)]),
        (5, None),
        (None, fourth),
    ]
    assert collect_sorted(deduped) == [(*row, *CONFLICTING_COLUMNS) for row in expected]


def test_empty_input_returns_no_groups(spark):
    assert find_simhash_groups(table(spark, [])).collect() == []


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40)
)
def test_union_find_root_is_smallest_node_in_component(links):
    union_find = UnionFind(31)
    for batch in np.array_split(np.array(links), 3):
        union_find.unite(*batch.T)
    assert dict(enumerate(union_find.roots)) == reference_components(range(31), links)


def test_merges_components_with_links_split_across_tasks(spark):
    chain = random.Random(6).sample(range(300), 300)
    links = [link for i, link in enumerate(zip(chain, chain[1:])) if i % 100 != 7]
    nodes_df = materialize(
        table(spark, [(n, n) for n in range(305)], "node long, least long")
    )
    links_df = materialize(table(spark, sorted(links), "a long, b long"))
    components = label_connected_components(nodes_df, links_df, task_links=40).select(
        "node", "group_least"
    )
    assert dict(collect_sorted(components)) == reference_components(range(305), links)


def test_variants_are_never_broadcast(spark):
    with watch_writes(executed_plan) as plans:
        find_spanning_links(spark.range(50))
    assert re.findall(r"(\w+Join) \[scope#\w+, wildcard", "".join(plans)) == [
        "SortMergeJoin"
    ]
