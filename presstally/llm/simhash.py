"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and deletion-variant signatures.

When split into ``distance // 2 + 1`` segments, two fingerprints within Hamming distance
``distance`` have a segment that differs in at most one bit (Zhang et al., SSDBM 2013). Each
segment value is indexed by its variants with one wildcard bit, and an equi-join on the variants
pairs values that are one bit apart. A variant matches only two values, so the join has no hot
keys. Fingerprints that share a value, or have either value of a pair, form a *cell* of candidates
that are compared pairwise. Oversized cells are split recursively on the remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from presstally.llm.documents import DOCUMENT_KEY, join_decisions, document_key
from presstally.llm.links import UnionFind, label_connected_components
from presstally.llm.tasks import map_batches, lengths_to_offsets, make_text_udf
from presstally.operators.joins import join_lookup
from presstally.workspace import materialize, new_folder, scratch

HASH_SEED = 42

# Maximum number of fingerprints per segment value to compare pairwise; larger cells are split.
CELL_SIZE = 4_096

_VOTE_BATCH_SIZE = 1 << 15
_BUCKET_KEY = ("scope", "value")


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Compute the fingerprint and near-duplicate group of each ``(doc_id, text)`` row.

    Returns ``doc_id``, ``text_hash``, the 64-bit ``fingerprint``, ``component_id`` (the smallest
    id reachable through fingerprints at most ``max_distance`` bits apart) and ``leads`` (true for
    that document, the group's representative). Null and blank texts have fingerprint zero and are
    matched like any other. Duplicate rows produce duplicate results. Rows with a null id are also
    matched, but only represent a group with no ids, whose ``component_id`` is null. If several
    texts share a group's smallest id, one of them is the representative.
    """
    if shingle_words < 1:
        raise ValueError("a shingle holds at least one word")
    spark = docs.sparkSession
    output_dir = new_folder(spark, "simhash")
    fingerprint_udf = make_text_udf(
        spark, partial(fingerprint, shingle_words=shingle_words), LongType()
    )
    sort_key = struct(col("doc_id").isNull().alias("unnumbered"), *DOCUMENT_KEY)
    with scratch(spark):
        fingerprints_df = materialize(
            docs.select(*document_key(), fingerprint_udf("text").alias("node"))
        )
        nodes_df = materialize(
            fingerprints_df.groupBy("node").agg(
                F.min(sort_key).alias("least"), count("*").alias("copies")
            )
        )
        edges_df = materialize(
            find_spanning_links(nodes_df.select("node"), max_distance, cell_size)
        )
        components_df = materialize(
            label_connected_components(nodes_df, edges_df).drop("least")
        )
        labelled_df = join_lookup(
            fingerprints_df, components_df, ["node"], counted_by="copies"
        ).select(
            *DOCUMENT_KEY,
            col("node").alias("fingerprint"),
            col("group_least.doc_id").alias("component_id"),
            (sort_key == col("group_least")).alias("leads"),
        )
        return materialize(labelled_df, output_dir)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_simhash_groups`.

    The group's representative is kept; if that row has duplicates, one copy is kept.
    """
    groups_df = find_simhash_groups(docs, shingle_words, max_distance)
    representatives_df = materialize(
        groups_df.filter("leads")
        .groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("repeats"))
    )
    deduped_df = join_decisions(
        docs, representatives_df.filter("repeats = 1"), "left_semi"
    )
    duplicate_keys_df = representatives_df.filter("repeats > 1")
    if not duplicate_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            join_decisions(docs, duplicate_keys_df, "left_semi").dropDuplicates(
                [*DOCUMENT_KEY]
            )
        )
    return deduped_df.select("row.*")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's signed SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Only A-Z is lower-cased, and words are split on ASCII whitespace. Every occurrence of a shingle
    is counted, and a text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True
    )


def find_spanning_links(
    fingerprints_df: DataFrame, max_distance: int = 3, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that span each near-duplicate group of distinct fingerprints.

    The connected components are the same as for all pairs within ``max_distance``. Instead of
    emitting those pairs, each cell links its members to their component's root, which may be
    further than ``max_distance`` away. The edge count is therefore linear in the fingerprint count.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    num_segments, width = max(2, max_distance // 2 + 1), 64
    members_df = fingerprints_df.toDF("node").withColumns(
        {"cell": lit(0), "unused": col("node")}
    )
    cell_dfs: list[DataFrame] = []
    while not cell_dfs or not members_df.isEmpty():
        bounds = list(
            pairwise(
                sorted({width * n // num_segments for n in range(num_segments + 1)})
            )
        )
        lengths = [high - low for low, high in bounds]
        members_df = materialize(
            _assign_cells(_explode_segments(members_df, bounds), max(lengths))
        )
        width -= min(lengths)
        # Once no bits remain, a cell's members differ only in the wildcard bits used to form it.
        needs_split = (col("crowd") > cell_size) & lit(width > 0)
        cell_dfs.append(members_df.filter(~needs_split).select("cell", "node"))
        members_df = members_df.filter(needs_split)
    grouped_df = (
        reduce(DataFrame.union, cell_dfs).groupBy("cell").agg(collect_list("node"))
    )
    nodes_df = grouped_df.toDF("cell", "nodes").select("nodes")
    return map_batches(nodes_df, partial(_verify_cells, max_distance), "a long, b long")


def _bits(value: Column, low: int, high: int) -> Column:
    """Extract bits ``[low, high)`` of a long, right-aligned. The range must be under 64 bits."""
    return shiftrightunsigned(value, low).bitwiseAND(
        lit((1 << high - low) - 1).cast("long")
    )


def _explode_segments(
    members_df: DataFrame, bounds: list[tuple[int, int]]
) -> DataFrame:
    """Explode each member into one row per segment, removing that segment from ``unused``."""
    unused, width = col("unused"), bounds[-1][1]
    segments = [
        struct(
            xxhash64("cell", lit(low)).alias("scope"),
            _bits(unused, low, high).alias("value"),
            (shiftleft(_bits(unused, high, width), low) + _bits(unused, 0, low)).alias(
                "unused"
            ),
        )
        for low, high in bounds
    ]
    return members_df.select("node", inline(array(*segments)))


def _assign_cells(segments_df: DataFrame, num_bits: int) -> DataFrame:
    """Assign each row, by segment value, to every cell that it shares with another row.

    ``crowd`` is the row count of the most frequent of a cell's one or two values.
    """
    buckets_df = materialize(
        segments_df.groupBy(*_BUCKET_KEY).agg(count("*").alias("size"))
    )
    wildcard = explode(array(*(lit(1 << bit).cast("long") for bit in range(num_bits))))
    variants_df = buckets_df.select("*", wildcard.alias("wildcard")).withColumn(
        "variant", col("value").bitwiseOR(col("wildcard"))
    )
    bit_set_df = (
        variants_df.filter("value = variant")
        .drop("value")
        .withColumnRenamed("size", "other")
    )
    # Force a sort-merge join. Spark estimates the size of the variants from the buckets file,
    # which is about 100x smaller, and would otherwise broadcast them.
    neighbours_df = variants_df.filter("value != variant").join(
        bit_set_df.hint("merge"), ["scope", "wildcard", "variant"]
    )
    pair_cells_df = neighbours_df.select(
        "scope",
        explode(array("value", "variant")).alias("value"),
        xxhash64("scope", "variant", "wildcard").alias("cell"),
        greatest("size", "other").alias("crowd"),
    )
    exact_cells_df = buckets_df.filter("size > 1").select(
        *_BUCKET_KEY, xxhash64(*_BUCKET_KEY), "size"
    )
    lookup_df = materialize(
        pair_cells_df.union(exact_cells_df)
        .groupBy(*_BUCKET_KEY)
        .agg(
            collect_list(struct("cell", "crowd")).alias("cells"),
            F.min("crowd").alias("size"),
        )
    )
    joined_df = join_lookup(segments_df, lookup_df, _BUCKET_KEY, counted_by="size")
    return joined_df.select(inline("cells"), "node", "unused")


def _verify_cells(max_distance: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = batch["nodes"].value_lengths().to_numpy()
    members = batch["nodes"].flatten().to_numpy()
    nodes, node_indices = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    cell_end = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    union_find = UnionFind(len(nodes))
    left = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < cell_end[left]]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        union_find.unite(node_indices[matches], node_indices[matches + offset])
    roots = nodes[union_find.roots]
    yield pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
