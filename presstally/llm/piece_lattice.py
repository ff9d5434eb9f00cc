"""Segmentation lattice and n-best decoding over a subword vocabulary.

A forward Viterbi pass computes the best path score up to each position. A backward A* search uses
those scores as its heuristic. Because the heuristic is exact, complete paths are popped from the
queue in descending score order (Nagata, COLING 1994).

If no piece spans two adjacent characters, every path has a token boundary between them. Texts are
split there into *chunks*, and the forward pass runs once, vectorised over all distinct chunks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa

from presstally.llm.tasks import binary_array, list_array, lengths_to_offsets


class PieceTrie:
    """A trie of scored vocabulary pieces, keyed by their UTF-8 bytes.

    An out-of-vocabulary character scores ``unknown_score``. It is encoded with byte fallback if
    ``byte_ids`` is given, and as ``unknown_id`` otherwise.
    """

    def __init__(
        self,
        pieces: Mapping[bytes, tuple[int, float]],
        unknown_id: int,
        unknown_score: float,
        byte_ids: Sequence[int] | None = None,
    ):
        self.unknown_id = unknown_id
        self.unknown_score = unknown_score
        self.byte_ids = None if byte_ids is None else np.array(byte_ids, np.int32)
        self.adjacent = np.zeros((256, 256), bool)
        prefixes = {
            piece[:size] for piece in pieces for size in range(len(piece) + 1)
        } | {b""}
        node_ids = {
            prefix: i
            for i, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        # Each transition (node id, next byte) sets one bit. Nodes are numbered in transition
        # order, so the rank of that bit is the id of the target node.
        transitions = np.zeros(len(node_ids) << 8, bool)
        transitions[
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in node_ids if prefix]
        ] = True
        self._step_bits = np.packbits(transitions, bitorder="little").view("<i8")
        self._steps_before = lengths_to_offsets(_popcount(self._step_bits))
        self.ids = np.full(len(node_ids), -1, np.int32)
        self.scores = np.zeros(len(node_ids))
        for piece, (piece_id, score) in pieces.items():
            self.ids[node_ids[piece]], self.scores[node_ids[piece]] = piece_id, score
        for prefix in prefixes:
            if len(prefix) > 1:
                self.adjacent[prefix[-2], prefix[-1]] = True

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(start, end, id, score)`` arrays for pieces at ``starts`` within ``limits``."""
        ends, nodes = starts, np.zeros(len(starts), np.int64)
        while len(starts):
            transitions, ends = nodes << 8 | data.take(ends), ends + 1
            shifted_bits = self._step_bits.take(transitions >> 6) << (~transitions & 63)
            nodes = self._steps_before.take(transitions >> 6) + _popcount(shifted_bits)
            in_trie = shifted_bits < 0
            matched = np.flatnonzero(in_trie & (self.ids.take(nodes) >= 0))
            pieces = nodes[matched]
            yield starts[matched], ends[matched], self.ids[pieces], self.scores[pieces]
            active = np.flatnonzero(in_trie & (ends < limits))
            starts, ends, limits, nodes = (
                a[active] for a in (starts, ends, limits, nodes)
            )


class Lattice:
    """The lattice of a batch of concatenated chunks, scored by the forward pass.

    Positions are byte offsets, and edges are sorted by end position. An edge's ``loss`` is the
    best score at its end position minus the best score that reaches it through this edge.
    """

    def __init__(self, index: PieceTrie, chunks: pa.BinaryArray):
        self.bounds = np.frombuffer(chunks.buffers()[1], np.int32, len(chunks) + 1)
        data = np.frombuffer(chunks.buffers()[2], np.uint8, self.bounds[-1])
        edges = [np.concatenate(column) for column in zip(*self._edges(index, data))]
        order = np.argsort(edges[1], kind="stable")
        self.start, end, self.ids, score = (column[order] for column in edges)
        del edges, order
        self.first_edge = lengths_to_offsets(np.bincount(end, minlength=len(data) + 1))
        self._forward(end, score)
        self._trace_best()

    def _edges(self, index: PieceTrie, data: np.ndarray) -> Iterator[tuple]:
        starts = np.flatnonzero(_is_char_start(data)).astype(np.int32)
        character_end = np.zeros(len(data), np.int32)
        character_end[starts] = np.append(starts[1:], len(data))
        is_unknown = character_end > 0
        limits = np.repeat(self.bounds[1:], np.diff(self.bounds))[starts]
        for start, end, ids, scores in index.matches(data, starts, limits):
            is_unknown[start[end == character_end[start]]] = False
            yield start, end, ids, scores
        start = np.flatnonzero(is_unknown).astype(np.int32)
        end = character_end[start]
        scores = np.full(len(start), index.unknown_score)
        if index.byte_ids is None:
            yield start, end, np.full(len(start), index.unknown_id, np.int32), scores
            return
        while len(start):
            yield start, start + 1, index.byte_ids[data[start]], scores
            start, end = start[start + 1 < end] + 1, end[start + 1 < end]
            scores = np.zeros(len(start))

    def _forward(self, end: np.ndarray, score: np.ndarray) -> None:
        """Run the Viterbi pass, relaxing edges in batches by end offset within their chunk."""
        chunk_start = np.repeat(self.bounds[:-1], np.diff(self.bounds))[self.start]
        # Position 0 always scores 0, so it serves as the start node of every chunk.
        source = np.where(self.start == chunk_start, 0, self.start)
        depth = end - chunk_start
        best = np.full(self.bounds[-1] + 1, -np.inf)
        best[0] = 0
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        for low, high in pairwise(
            np.unique(lengths_to_offsets(np.bincount(depth))).tolist()
        ):
            level = order[low:high]
            np.maximum.at(
                best, end.take(level), best.take(source.take(level)) + score.take(level)
            )
        self.loss = best.take(end) - (best.take(source) + score)
        self.scores = best[self.bounds[1:]]

        zero_loss_edges = np.flatnonzero(self.loss == 0)
        best_edges = zero_loss_edges[np.append(np.diff(end[zero_loss_edges]) > 0, True)]
        self._best_edge = np.zeros(len(best), np.int32)
        self._best_edge[end[best_edges]] = best_edges
        alternative_losses = self.loss.copy()
        alternative_losses[best_edges] = np.inf
        self._least_loss = np.full(len(best), np.inf)
        np.minimum.at(self._least_loss, end, alternative_losses)

    def _trace_best(self) -> None:
        """Backtrack to set each chunk's ``best_ids`` and ``gap`` (its second-best path's loss)."""
        chunk = np.arange(len(self.bounds) - 1)
        position = self.bounds[1:]
        self.gap, lengths = np.full(len(chunk), np.inf), np.zeros(len(chunk), np.int64)
        on_path = np.zeros(len(self._best_edge), bool)
        while len(chunk):
            on_path[position] = True
            lengths[chunk] += 1
            self.gap[chunk] = np.minimum(self.gap[chunk], self._least_loss[position])
            position = self.start[self._best_edge[position]]
            active = position > self.bounds[chunk]
            chunk, position = chunk[active], position[active]
        self.best_ids = list_array(
            self.ids[self._best_edge[on_path]], lengths_to_offsets(lengths)
        )

    def paths(self, chunks: Sequence[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield ``(loss, ids per chunk)`` for every path through ``chunks``, best first.

        Uses backward A*, where a hypothesis is a path suffix. Its score plus the forward score at
        its start equals the best total minus its edge losses, so the queue is ordered by loss.
        """
        spans = [self.bounds[chunk : chunk + 2].tolist() for chunk in chunks]
        counter = count(1)
        queue = [(0.0, 0, len(spans), None, None)]
        while queue:
            loss, _, span_idx, position, path = heapq.heappop(queue)
            if position is None or position == spans[span_idx][0]:
                span_idx -= 1
                if span_idx < 0:
                    yield loss, _backtrack(path, len(spans))
                    continue
                position = spans[span_idx][1]
            best_edge = self._best_edge.item(position)
            edges = range(
                self.first_edge.item(position), self.first_edge.item(position + 1)
            )
            # Break ties in LIFO order so that one path completes before others are expanded.
            for edge in (*(edge for edge in edges if edge != best_edge), best_edge):
                new_path = (span_idx, self.ids.item(edge), path)
                total = loss + self.loss.item(edge)
                heapq.heappush(
                    queue,
                    (total, -next(counter), span_idx, self.start.item(edge), new_path),
                )


def best_segmentations(
    index: PieceTrie, texts: Sequence[bytes], n_best: int
) -> Iterator[list[tuple[float, np.ndarray]]]:
    """Yield up to ``n_best`` top segmentations of each valid UTF-8 text, as ``(score, ids)``."""
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    if not text_offsets[-1]:
        yield from ([(0.0, np.empty(0, np.int32))] for _ in texts)
        return
    data = np.frombuffer(b"".join(texts), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~index.adjacent[data[:-1], data[1:]] & _is_char_start(data[1:])
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = binary_array(data, chunk_offsets).dictionary_encode()
    lattice = Lattice(index, encoded.dictionary)
    chunks = encoded.indices.to_numpy()
    best_ids = lattice.best_ids.take(encoded.indices)
    ids = best_ids.flatten().to_numpy()
    id_offsets = best_ids.offsets.to_numpy()

    for first, end in pairwise(chunk_offsets.searchsorted(text_offsets).tolist()):
        # Only alternatives in the chunks with the smallest gaps can reach the n-best list.
        gaps = lattice.gap[chunks[first:end]]
        candidates = (
            first + np.sort(np.argsort(gaps, kind="stable")[: n_best - 1])
        ).tolist()
        bounds = [first, *(bound for i in candidates for bound in (i, i + 1)), end]
        fixed_ids = [
            ids[low:high] for low, high in id_offsets[bounds].reshape(-1, 2).tolist()
        ]
        best_score = float(lattice.scores[chunks[first:end]].sum())
        yield [
            (best_score - loss, _interleave(fixed_ids, variable_ids))
            for loss, variable_ids in islice(
                lattice.paths(chunks[candidates].tolist()), n_best
            )
        ]


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words.view(np.uint64))


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _backtrack(path: tuple | None, num_spans: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(num_spans)]
    while path:
        span_idx, piece_id, path = path
        ids[span_idx].append(piece_id)
    return ids


def _interleave(
    fixed_ids: list[np.ndarray], variable_ids: list[list[int]]
) -> np.ndarray:
    runs = [run for pair in zip(fixed_ids, variable_ids) for run in pair]
    return np.concatenate([*runs, fixed_ids[-1]], dtype=np.int32)
