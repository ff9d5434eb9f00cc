import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from presstally.llm.top_k import ColumnarBlock, top_inner_products
from tests.llm.helpers import collect_sorted, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
EVERY_TENTH = "vec_id % 10 = 0"


def reference_top_k(rows: list[tuple], k: int) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(1_024 * x) for x in vector]) for vec_id, vector in rows
    ]
    results = []
    for i, (query_id, query) in enumerate(quantized):
        candidates = quantized[:i] + quantized[i + 1 :] if query_id % 10 == 0 else []
        scored = [
            (vec_id, sum(x * y for x, y in zip(query, vector)))
            for vec_id, vector in candidates
        ]
        top_hits = sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]
        results += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    return sorted(results)


@pytest.mark.parametrize("block_values", [1 << 21, 400])
def test_matches_brute_force_with_ties_and_edge_case_rows(
    spark, with_clashing_columns, block_values
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 21)) * rng.lognormal(size=(300, 1))
    vectors[::3] = vectors[0]
    valid_rows = list(enumerate(vectors.tolist(), -20))
    valid_rows += [
        valid_rows[20],
        (400, [0.0] * 21),
        (410, [9.0, -9.0]),
        (420, []),
        (431, [1e5] * 21),
    ]
    invalid_rows = [
        (500, None),
        (510, [1.0, None]),
        (520, [math.nan]),
        (521, [-math.inf]),
    ]
    invalid_rows += [(None, [5.0] * 21), (530, [1e300])]
    embeddings = with_clashing_columns(
        table(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    )
    is_query = expr(EVERY_TENTH)
    actual = top_inner_products(
        embeddings, is_query, 7, step=4, block_values=block_values
    )
    assert collect_sorted(actual) == reference_top_k(valid_rows, 7)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])], [(0, [1.0]), (1, [-0.0001])]]
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    actual = top_inner_products(table(spark, rows, VECTORS_SCHEMA), expr(EVERY_TENTH))
    assert collect_sorted(actual) == reference_top_k(rows, 10)


@pytest.mark.parametrize("largest", [2, 1_000, 2**27])
@pytest.mark.parametrize("fading", [1.0, 0.7])
def test_pruning_keeps_exact_top_k_with_ties(largest, fading):
    rng = np.random.default_rng(largest)
    vectors = (
        rng.integers(-largest, largest, (2_000, 30)) * fading ** np.arange(30)
    ).astype(int)
    block = ColumnarBlock(vectors, step=8)
    for query in vectors[:20]:
        scores = vectors @ query
        top_indices = np.flatnonzero(scores >= np.sort(scores)[-5])
        indices, actual_scores = block.survivors(query, 5)
        assert (indices.tolist(), actual_scores.tolist()) == (
            top_indices.tolist(),
            scores[top_indices].tolist(),
        )
