"""Column generation solver for the cutting-stock problem.

Based on Gilmore and Gomory (1961). A linear program chooses how often to use each pattern, and a knapsack subproblem
over its dual prices generates improving patterns. The input is a length histogram, so the problem size depends on the
capacity rather than the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Every basis is a feasible solution, so it is safe to stop early if the solver stalls.
_MAX_PIVOTS_PER_SIZE = 200


class SequenceLayout(NamedTuple):
    """The ordered piece lengths packed into one sequence, and the number of sequences with this layout."""

    lengths: tuple[int, ...]
    repeats: int


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, max_buckets: int = 256
) -> list[SequenceLayout]:
    """Plan layouts that pack exactly the pieces in `histogram` (length: count) into a small number of sequences.

    For the linear program, lengths are rounded up to at most `max_buckets` sizes. Pattern usage counts are rounded down
    and the patterns are filled with actual lengths, longest first. The few remaining pieces are packed using
    first-fit decreasing.
    """
    bucket_width = -(-capacity // max_buckets)
    remaining = Counter(histogram)
    lengths_by_size: dict[int, list[int]] = {}
    for length in sorted(remaining, reverse=True):
        lengths_by_size.setdefault(
            min(-(-length // bucket_width), capacity // bucket_width), []
        ).append(length)
    if not lengths_by_size:
        return []
    sizes = sorted(lengths_by_size)
    demand = np.array(
        [sum(remaining[length] for length in lengths_by_size[size]) for size in sizes],
        float,
    )
    patterns, usage = solve_relaxation(
        np.array(sizes), demand, capacity // bucket_width
    )
    layouts = []
    for pattern, repeats in zip(
        patterns, np.floor(usage + _TOLERANCE).astype(np.int64).tolist()
    ):
        slots = [
            lengths_by_size[size] for size in np.repeat(sizes, pattern)[::-1].tolist()
        ]
        layouts += _fill_pattern(slots, repeats, remaining)
    return [*layouts, *_first_fit_decreasing(remaining, capacity)]


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns and the fractional usage that meets demand with the minimum total.

    Each pattern is a row of counts by ascending size. Uses the revised simplex method, starting from single-size
    patterns.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    usage = basis_inverse @ demand
    lower_bound = sizes @ demand / capacity
    candidates = patterns.astype(float)
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        if (candidates @ dual_prices).max() <= 1 + _TOLERANCE:
            candidates = _solve_knapsack_patterns(sizes, dual_prices, capacity)
        entering = candidates[(candidates @ dual_prices).argmax()]
        if entering @ dual_prices <= 1 + _TOLERANCE or usage.sum() <= lower_bound * (
            1 + _TOLERANCE
        ):
            break
        direction = basis_inverse @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            ((usage[eligible_rows] + _TOLERANCE**2) / direction[eligible_rows]).argmin()
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step_size = usage[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        usage = np.maximum(usage - direction * step_size, 0)
        patterns[leaving], basis_inverse[leaving], usage[leaving] = (
            entering,
            pivot_row,
            step_size,
        )
    return patterns, usage


def _solve_knapsack_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, find the highest-value pattern that contains it, using the unbounded knapsack recurrence."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes[0], capacity + 1):
        num_fitting = np.searchsorted(sizes, subcapacity, side="right")
        candidate_values = (
            values[subcapacity - sizes[:num_fitting]] + dual_prices[:num_fitting]
        )
        best = candidate_values.argmax()
        if candidate_values[best] > 0:
            values[subcapacity], patterns[subcapacity] = (
                candidate_values[best],
                patterns[subcapacity - sizes[best]],
            )
            patterns[subcapacity, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _allocate_layout(
    lengths: list[int], max_repeats: float, remaining: Counter
) -> SequenceLayout:
    """Repeat a layout as often as `remaining` allows, up to `max_repeats`, and subtract the pieces used in place."""
    required = Counter(lengths)
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in required.items())
    )
    remaining.subtract({length: count * repeats for length, count in required.items()})
    return SequenceLayout(tuple(lengths), repeats)


def _fill_pattern(
    slots: list[list[int]], repeats: int, remaining: Counter
) -> Iterator[SequenceLayout]:
    """Yield layouts for up to `repeats` uses of one pattern. Each slot lists the lengths that it can hold."""
    while repeats:
        selected: Counter = Counter()
        for lengths in slots:
            selected.update(
                [length for length in lengths if remaining[length] > selected[length]][
                    :1
                ]
            )
        if not selected:
            return
        layout = _allocate_layout(list(selected.elements()), repeats, remaining)
        repeats -= layout.repeats
        yield layout


def _first_fit_decreasing(
    remaining: Counter, capacity: int
) -> Iterator[SequenceLayout]:
    while lengths := sorted(+remaining):
        selected = []
        free_capacity = capacity
        index = len(lengths)
        while index := bisect_right(lengths, free_capacity, hi=index):
            index -= 1
            count = min(remaining[lengths[index]], free_capacity // lengths[index])
            selected += [lengths[index]] * count
            free_capacity -= lengths[index] * count
        yield _allocate_layout(selected, np.inf, remaining)
