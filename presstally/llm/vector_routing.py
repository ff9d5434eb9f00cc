"""Route unit vectors to their nearest shards and to dense clusters of near duplicates."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

NO_DENSE_CLUSTER = -1

_BATCH_SIZE = 256
_KMEANS_ITERATIONS = 6

# Sample size for dense cluster detection, and minimum sampled members per cluster, which allows at
# most 256 clusters. Smaller groups need no special handling.
_CROWD_SAMPLE, _CROWD_MEMBERS = 4_096, 16


@dataclass(frozen=True)
class ShardRouter:
    """A two-level quantizer with one shard per centroid pair, plus dense cluster centroids.

    ``fine`` clusters the residuals left after projecting vectors onto their ``coarse`` centroid, so
    a few thousand centroids address millions of shards. A dense cluster's angular radius is half
    the match threshold's angle, so by the triangle inequality all its members match each other and
    need not be compared.
    """

    coarse: np.ndarray
    fine: np.ndarray
    crowds: np.ndarray
    crowd_cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, shards: int, max_centres: int, threshold: float
    ) -> ShardRouter:
        """Fit roughly ``shards`` shards to a sample, and dense clusters for cosine ``threshold``."""
        coarse = spherical_kmeans(sample, min(shards, max_centres))
        _, residuals = _project(
            sample, coarse[nearest_centres(sample, coarse, 1)[:, 0]]
        )
        fine = spherical_kmeans(
            residuals, min(math.ceil(shards / max_centres), max_centres)
        )
        if len(fine) == 1:
            fine = np.zeros_like(fine)
        min_cluster_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
        dense_centroids = _find_dense_clusters(
            sample[:_CROWD_SAMPLE].astype(np.float64), threshold, min_cluster_cosine
        )
        return cls(coarse, fine, dense_centroids, min_cluster_cosine)

    @property
    def shards(self) -> int:
        """The number of shards."""
        return len(self.coarse) * len(self.fine)

    def closest_shards(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return up to ``k`` nearest shards for each vector, nearest first."""
        shard_ids, similarities = [], []
        for coarse_ids in nearest_centres(vectors, self.coarse, k).T:
            projections, residuals = _project(vectors, self.coarse[coarse_ids])
            for fine_ids in nearest_centres(residuals, self.fine, k).T:
                shard_ids.append(coarse_ids * len(self.fine) + fine_ids)
                similarities.append(
                    projections + _project(residuals, self.fine[fine_ids])[0]
                )
        order = np.argsort(-np.column_stack(similarities), kind="stable")[:, :k]
        return np.take_along_axis(np.column_stack(shard_ids), order, 1)

    def crowd_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's dense cluster id, or ``NO_DENSE_CLUSTER``."""
        cluster_ids = np.full(len(vectors), NO_DENSE_CLUSTER)
        for cluster_id, centroid in enumerate(self.crowds):
            cluster_ids[vectors @ centroid >= self.crowd_cosine] = cluster_id
        return cluster_ids


def nearest_centres(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` nearest centroids for each vector, nearest first."""
    k = min(k, len(centroids))
    columns = centroids.T.astype(np.float64)
    results = [np.empty((0, k), np.int64)]
    for start in range(0, len(vectors), _BATCH_SIZE):
        distances = -(vectors[start : start + _BATCH_SIZE] @ columns)
        top_indices = np.sort(np.argpartition(distances, k - 1)[:, :k])
        order = np.argsort(np.take_along_axis(distances, top_indices, 1), kind="stable")
        results.append(np.take_along_axis(top_indices, order, 1))
    return np.concatenate(results)


def spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` distinct unit centroids to ``vectors``, which must be in random order."""
    centroids = _l2_normalize(vectors[:k])
    for _ in range(_KMEANS_ITERATIONS):
        # A small weight on the previous centroid keeps it in place if its cluster is empty.
        sums = 1e-3 * centroids
        np.add.at(sums, nearest_centres(vectors, centroids, 1)[:, 0], vectors)
        centroids = _l2_normalize(sums)
    return np.unique(centroids, axis=0)


def _find_dense_clusters(
    sample: np.ndarray, threshold: float, min_cluster_cosine: float
) -> np.ndarray:
    centroids = []
    unassigned = np.ones(len(sample), bool)
    for seed_index, vector in enumerate(sample):
        if (
            unassigned[seed_index]
            and (neighbours := sample @ vector >= threshold).sum() >= _CROWD_MEMBERS
        ):
            centroid = _l2_normalize(sample[neighbours].sum(axis=0))
            members = unassigned & (sample @ centroid >= min_cluster_cosine)
            if members.sum() >= _CROWD_MEMBERS:
                centroids.append(centroid)
                unassigned &= ~members
    return np.array(centroids)


def _project(
    vectors: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's scalar projection onto its direction, and the residual vector."""
    projections = (vectors * directions).sum(axis=1)
    return projections, vectors - projections[:, None] * directions


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-30)
