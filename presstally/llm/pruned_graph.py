"""Per-shard graph index with greedy search and robust pruning (Subramanya et al., NeurIPS 2019).

Vectors are L2-normalised, so cosine similarity is their inner product. Each step is vectorised
over a batch of queries. Node lists are fixed-width rows, padded with the node count as a sentinel.
"""

from __future__ import annotations

import numpy as np

from presstally.llm.tasks import lengths_to_offsets
from presstally.llm.vector_routing import nearest_centres, spherical_kmeans

_BATCH_SIZE = 256
_NUM_MEDOIDS = 16
_BUILD_PASSES = 2

# Added to every distance so that near-identical vectors do not prune each other.
_MIN_DISTANCE = 1e-6

# Flag stored in the lowest bit of a packed beam entry.
_VISITED = 1


class ShardGraph:
    """A single-layer directed graph over a shard's vectors, with a few medoids as entry points."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        self.size, self.edges = len(vectors), edges
        self._vectors = np.vstack(
            [vectors, np.zeros_like(vectors[:1])], dtype=np.float32
        )
        nearest = nearest_centres(spherical_kmeans(vectors, _NUM_MEDOIDS), vectors, 1)
        self._medoids = np.unique(nearest)

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, alpha: float
    ) -> ShardGraph:
        """Refine a random graph: search for each node, prune visited nodes, add reverse edges."""
        size = len(vectors)
        graph = cls(
            vectors, np.random.default_rng(0).integers(size, size=(size, degree))
        )
        for _ in range(_BUILD_PASSES):
            for nodes in graph._batches():
                visited, _ = graph.search(graph._vectors[nodes], beam, nodes)
                # The search path, including the medoids, provides a node's long-range edges.
                graph._prune(nodes, np.hstack([visited, graph._starts(nodes)]), alpha)
            in_neighbours = graph._sources(2 * degree)
            for nodes in graph._batches():
                graph._prune(nodes, in_neighbours[nodes], alpha, only_if_full=True)
        return graph

    def search(
        self, queries: np.ndarray, beam: int, own_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a greedy beam search and return each query's visited nodes and their similarities.

        The search starts at the medoids and at the query's own node, unless that is padding. It
        expands the nearest unvisited candidate until the ``beam`` nearest have all been visited.
        """
        num_queries = len(queries)
        padding = _pack_entries(np.float32(np.inf), self.size) | _VISITED
        seen = np.zeros((num_queries, self.size + 1), bool)
        seen[:, self.size] = True
        queries = np.asarray(queries, np.float32)[:, :, None]
        query_ids = np.arange(num_queries)
        nodes = self._starts(own_nodes)
        candidates = np.full((num_queries, beam), padding)
        path = []
        while len(query_ids):
            flat_idx = nodes + query_ids[:, None] * (self.size + 1)
            entries = _pack_entries(
                _cosine_distance((self._vectors.take(nodes, 0) @ queries)[:, :, 0]),
                nodes,
            )
            candidates = np.hstack(
                [candidates, np.where(seen.take(flat_idx), padding, entries)]
            )
            candidates.sort()
            seen.put(flat_idx, True)
            candidates = candidates[:, :beam]
            rows = np.arange(len(candidates))
            selected = (candidates & _VISITED).argmin(axis=1)
            next_entries = candidates[rows, selected]
            candidates[rows, selected] |= _VISITED
            if not (active := (next_entries & _VISITED) == 0).all():
                query_ids = query_ids[active]
                queries = queries[active]
                candidates = candidates[active]
                next_entries = next_entries[active]
            path.append(np.full(num_queries, padding))
            path[-1][query_ids] = next_entries
            nodes = self.edges.take(_unpack_nodes(next_entries), 0)
        visited = np.column_stack(path)
        return _unpack_nodes(visited), 1 - _unpack_distances(visited)

    def expand_range(
        self, queries: np.ndarray, hits: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Expand ``hits`` breadth-first through matching nodes, following edges in both directions.

        A match has similarity of at least ``threshold`` to any query. The result size is unbounded.
        """
        seen = np.zeros(self.size + 1, bool)
        results = []
        while len(hits):
            frontier = np.zeros_like(seen)
            frontier[hits] = seen[hits] = True
            results.append(np.flatnonzero(frontier))
            is_neighbour = np.append(frontier[self.edges].any(axis=1), False)
            is_neighbour[self.edges[hits]] = True
            candidates = np.flatnonzero((is_neighbour & ~seen)[: self.size])
            seen[candidates] = True
            hits = candidates[
                (self._vectors[candidates] @ queries.T >= threshold).any(axis=1)
            ]
        return np.concatenate([hits, *results])

    def _starts(self, own_nodes: np.ndarray) -> np.ndarray:
        return np.column_stack([np.tile(self._medoids, (len(own_nodes), 1)), own_nodes])

    def _batches(self) -> list[np.ndarray]:
        return np.split(
            np.arange(self.size), range(_BATCH_SIZE, self.size, _BATCH_SIZE)
        )

    def _prune(
        self,
        nodes: np.ndarray,
        proposed: np.ndarray,
        alpha: float,
        only_if_full: bool = False,
    ) -> None:
        """Select out-edges from the current and ``proposed`` neighbours, nearest first.

        A candidate is pruned if a selected one is ``alpha`` times closer to it than the node is.
        With ``only_if_full``, a node keeps all its candidates if they fit within the degree limit.
        """
        candidates = self._others(nodes, np.hstack([proposed, self.edges[nodes]]))
        is_padding = candidates == self.size
        vectors = self._vectors.take(candidates, 0)
        dist = _cosine_distance((vectors @ self._vectors[nodes, :, None])[:, :, 0])
        dist[is_padding] = np.inf
        rows = np.arange(len(nodes))
        degree = self.edges.shape[1]
        should_prune = (~is_padding).sum(axis=1, keepdims=True) > degree * only_if_full
        for column in range(degree):
            nearest = dist.argmin(axis=1)
            is_valid = np.isfinite(dist[rows, nearest])
            self.edges[nodes, column] = np.where(
                is_valid, candidates[rows, nearest], self.size
            )
            dist_to_selected = _cosine_distance(
                (vectors @ vectors[rows, nearest, :, None])[:, :, 0]
            )
            dist[should_prune & (alpha * dist_to_selected < dist)] = dist[
                rows, nearest
            ] = np.inf

    def _others(self, nodes: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Remove duplicates, self-loops and excess padding from each node's neighbour list."""
        neighbours = np.sort(
            np.where(neighbours == nodes[:, None], self.size, neighbours)
        )
        neighbours[:, 1:][neighbours[:, 1:] == neighbours[:, :-1]] = self.size
        return np.sort(neighbours)[
            :, : (neighbours < self.size).sum(axis=1).max(initial=1)
        ]

    def _sources(self, width: int) -> np.ndarray:
        """Return the ``width`` nearest in-neighbours of each node."""
        similarity = np.concatenate(
            [
                self._vectors[self.edges[n]] @ self._vectors[n, :, None]
                for n in self._batches()
            ]
        )
        order = np.lexsort((-similarity.ravel(), self.edges.ravel()))
        targets = self.edges.ravel()[order]
        sources = order // self.edges.shape[1]
        rank = np.arange(len(order)) - lengths_to_offsets(np.bincount(targets))[targets]
        in_neighbours = np.full((self.size + 1, width), self.size)
        in_neighbours[targets[rank < width], rank[rank < width]] = sources[rank < width]
        return in_neighbours


def _cosine_distance(similarity: np.ndarray) -> np.ndarray:
    return np.maximum(1 - similarity, 0) + _MIN_DISTANCE


def _pack_entries(distance: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    """Pack each float32 distance and node id into an int64 that sorts by ascending distance."""
    return distance.view(np.int32).astype(np.int64) << 32 | nodes << 1


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFF_FFFF) >> 1


def _unpack_distances(entries: np.ndarray) -> np.ndarray:
    return (entries >> 32).astype(np.int32).view(np.float32)
