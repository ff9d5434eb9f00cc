"""Plan sequence packing from a length histogram (based on Krell et al., arXiv:2107.02027).

A *pattern* is a short list of lengths that fills a sequence exactly. Pattern repeat counts are
fitted to the histogram by non-negative least squares and rounded; the remaining pieces are packed
with best-fit decreasing. Time and memory depend on the capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PATTERNS_PER_DEPTH = 8_192
_MAX_ITERATIONS = 1_000
_TOLERANCE = 1e-9


class Layout(NamedTuple):
    """An ordered list of ``(length, piece count)`` runs shared by ``repeats`` sequences."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray, depth: int = 5) -> list[Layout]:
    """Return layouts with exactly ``histogram[n]`` pieces of each length ``n``, 1 to capacity."""
    patterns = enumerate_patterns(histogram, depth)
    layouts, remaining = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return layouts + list(best_fit(remaining))


def enumerate_patterns(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Return patterns of up to ``depth`` observed lengths, each a descending, zero-padded row.

    All patterns of one or two pieces are included. Deeper patterns can number in the billions, so
    a fixed number is sampled: each length is the first piece of an equal share, and the other
    pieces follow the length distribution.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    first_lengths = np.tile(
        lengths, max(2, _PATTERNS_PER_DEPTH // max(1, len(lengths)))
    )
    cumulative_counts = np.cumsum(histogram)
    rng = np.random.default_rng(0)
    candidates_by_depth = []
    for num_pieces in range(1, depth + 1):
        candidates = np.zeros((len(first_lengths), depth), np.int64)
        candidates[:, 0] = first_lengths
        for position in range(1, num_pieces):
            free_space = capacity - candidates.sum(axis=1)
            sampled_lengths = cumulative_counts.searchsorted(
                np.ceil(rng.random(len(free_space)) * cumulative_counts[free_space])
            )
            candidates[:, position] = (
                free_space if position == num_pieces - 1 else sampled_lengths
            )
        candidates_by_depth.append(candidates)
    patterns = np.concatenate(candidates_by_depth)
    is_valid = ((histogram[patterns] > 0) | (patterns == 0)).all(1) & (
        patterns.sum(1) == capacity
    )
    return -np.unique(np.sort(-patterns[is_valid], axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Errors are weighted by piece length in tokens. The solver is accelerated projected gradient
    descent, which needs only the sparse patterns.
    """
    weights = np.linspace(0, 1, len(histogram))
    columns = np.ascontiguousarray(patterns.T)

    def count_pieces(repeats: np.ndarray) -> np.ndarray:
        return sum(np.bincount(column, repeats, len(histogram)) for column in columns)

    def compute_weighted_sums(by_length: np.ndarray) -> np.ndarray:
        return (weights * by_length)[columns].sum(axis=0)

    # The row sums of the normal matrix bound its curvature, giving each pattern a safe step size.
    step_size = 1 / compute_weighted_sums(count_pieces(np.ones(len(patterns))))
    repeats = lookahead = np.zeros(len(patterns))
    for iteration in range(_MAX_ITERATIONS):
        updated = np.maximum(
            0,
            lookahead
            - step_size * compute_weighted_sums(count_pieces(lookahead) - histogram),
        )
        delta, repeats = updated - repeats, updated
        if np.abs(delta).sum() <= _TOLERANCE * repeats.sum():
            break
        lookahead = repeats + iteration / (iteration + 3) * delta
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Layout], np.ndarray]:
    """Round repeats, capped by the available pieces; return layouts and the residual histogram."""
    remaining, layouts = histogram.copy(), []
    rounded = np.rint(repeats).astype(np.int64)
    for pattern, requested in zip(
        patterns[rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        runs = tuple(Counter(filter(None, pattern)).items())
        if allocated := min(
            requested, *(int(remaining[length]) // count for length, count in runs)
        ):
            layouts.append(Layout(runs, allocated))
            for length, count in runs:
                remaining[length] -= count * allocated
    return layouts, remaining


def best_fit(histogram: np.ndarray) -> Iterator[Layout]:
    """Pack pieces with best-fit decreasing, filling sequences with the same layout in bulk."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[Layout]] = {
        capacity: [Layout((), int(histogram.sum()))]
    }
    free_spaces = [capacity]

    def add_layout(
        free_space: int, runs: tuple[tuple[int, int], ...], repeats: int
    ) -> None:
        if repeats:
            if free_space not in by_free_space:
                insort(free_spaces, free_space)
            by_free_space.setdefault(free_space, []).append(Layout(runs, repeats))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(free_spaces, length)
            free_space = free_spaces[index]
            runs, repeats = by_free_space[free_space].pop()
            if not by_free_space[free_space]:
                del by_free_space[free_space], free_spaces[index]
            per_sequence = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            add_layout(free_space, runs, repeats - num_filled)
            add_layout(
                free_space - per_sequence * length,
                (*runs, (length, per_sequence)),
                num_filled,
            )
            remaining -= per_sequence * num_filled
    return (
        layout
        for layouts in by_free_space.values()
        for layout in layouts
        if layout.runs
    )
