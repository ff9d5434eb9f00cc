"""Synthetic text generators, DataFrame helpers and shared reference implementations."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests import builders

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "lines",
    "removed",
    "cuts",
    "edit",
    "node",
    "position",
    "a.b",
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from literal rows, using the documents schema by default."""
    return builders.table(spark, schema, list(rows))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def random_sentence(rng: random.Random, num_words: int = 9) -> str:
    lengths = (rng.randint(2, 9) for _ in range(num_words))
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]
    return " ".join(words).capitalize() + "."


def random_text(rng: random.Random, num_sentences: int = 8) -> str:
    return " ".join(
        random_sentence(rng, rng.randint(7, 13)) for _ in range(num_sentences)
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}
