"""Compute a bin-packing plan from a histogram of piece lengths, using linear grouping.

Follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in linear time" (1981):

1. Sort the large pieces, split them into groups of equal cardinality, and round each up to its group's maximum length.
2. Solve a linear programme (LP) over the few resulting sizes to find how often to use each sequence configuration.
3. Replace the rounded sizes with the actual piece lengths.
4. Use best fit to add the small pieces and the few large ones left over from rounding down the LP solution.

Every step operates on counts of identical sequences, so time and memory depend on the capacity, not the corpus size.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# The LP solver stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_MAX_PIVOTS_PER_SIZE = 50


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences. ``runs`` holds (piece length, number of pieces) pairs."""

    count: int
    runs: tuple[tuple[int, int], ...]

    def extended(self, count: int, length: int, copies: int = 1) -> Pattern:
        return Pattern(count, (*self.runs, (length, copies)))


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Pattern]:
    """Return patterns that contain exactly the pieces in ``histogram``.

    Pieces no longer than ``small_share * capacity`` are treated as small.
    """
    full_patterns = (
        [Pattern(histogram[capacity], ((capacity, 1),))]
        if histogram.get(capacity)
        else []
    )
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    lengths_by_size = build_linear_groups(large_counts, groups)
    demands = {
        size: sum(count for _, count in length_counts)
        for size, length_counts in lengths_by_size.items()
    }
    patterns = full_patterns + list(
        _assign_actual_lengths(
            solve_configuration_lp(demands, capacity), lengths_by_size
        )
    )

    remaining = Counter(histogram)
    for pattern in patterns:
        for length, copies in pattern.runs:
            remaining[length] -= copies * pattern.count
    return _pack_best_fit(patterns, +remaining, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to its (actual length, count) pairs. Groups that round to the same size are merged."""
    cardinality = -(-sum(histogram.values()) // groups)
    lengths_by_size: dict[int, deque[tuple[int, int]]] = {}
    free_slots = rounded_size = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                free_slots, rounded_size = cardinality, length
            assigned = min(free_slots, count)
            lengths_by_size.setdefault(rounded_size, deque()).append((length, assigned))
            free_slots = free_slots - assigned
            count = count - assigned
    return lengths_by_size


def solve_configuration_lp(demands: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Solve the configuration LP by column generation (Gilmore and Gomory, 1961) and round the solution down."""
    if not demands:
        return []
    sizes = np.array(list(demands))
    demand_vector = np.array(list(demands.values()), float)
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / basis.diagonal())
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inv @ entering
        solution = np.maximum(basis_inv @ demand_vector, 0)
        ratios = np.where(
            direction > _TOLERANCE, solution / np.maximum(direction, _TOLERANCE), np.inf
        )
        leaving = int(ratios.argmin())
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        basis_inv[leaving], basis[:, leaving] = pivot_row, entering

    return [
        Pattern(
            int(count),
            tuple(
                (int(size), int(copies))
                for size, copies in zip(sizes, column)
                if copies
            ),
        )
        for count, column in zip(basis_inv @ demand_vector + 1e-6, basis.T)
        if count >= 1
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem: return the piece count per size that maximises a sequence's total price."""
    best_value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        if price > best_value[size]:
            while size <= capacity:
                np.maximum(
                    best_value[size:], best_value[:-size] + price, out=best_value[size:]
                )
                size, price = 2 * size, 2 * price

    copies = np.zeros(len(sizes))
    free_space = capacity
    while best_value[free_space] > 0:
        best_idx = np.where(
            sizes <= free_space,
            best_value.take(free_space - sizes, mode="clip") + prices,
            -np.inf,
        ).argmax()
        copies[best_idx] += 1
        free_space -= sizes[best_idx]
    return copies


def _assign_actual_lengths(
    configurations: list[Pattern], lengths_by_size: dict[int, deque[tuple[int, int]]]
) -> Iterator[Pattern]:
    """Fill each slot with an actual length from its group, splitting a pattern when its sequences get different ones."""
    for configuration in configurations:
        patterns = [Pattern(configuration.count, ())]
        for size, copies in configuration.runs:
            for _ in range(copies):
                patterns = [
                    split
                    for pattern in patterns
                    for split in _fill_slot(pattern, lengths_by_size[size])
                ]
        yield from (pattern for pattern in patterns if pattern.runs)


def _fill_slot(
    pattern: Pattern, length_counts: deque[tuple[int, int]]
) -> Iterator[Pattern]:
    remaining = pattern.count
    while remaining and length_counts:
        length, available = length_counts.popleft()
        assigned = min(remaining, available)
        if assigned < available:
            length_counts.appendleft((length, available - assigned))
        yield pattern.extended(assigned, length)
        remaining -= assigned
    if remaining:
        yield Pattern(remaining, pattern.runs)


def _pack_best_fit(
    patterns: list[Pattern], histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Pack by best-fit decreasing: add each piece, longest first, to the fullest sequence it fits in, or a new one."""
    by_free_space: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for pattern in patterns:
        by_free_space[
            capacity - sum(length * copies for length, copies in pattern.runs)
        ].append(pattern)
    by_free_space[capacity].append(Pattern(sum(histogram.values()), ()))

    for length, count in sorted(histogram.items(), reverse=True):
        free_space = length
        while count:
            while not by_free_space[free_space]:
                free_space += 1
            # A sequence remains the best fit until it runs out of space, so add as many pieces as fit at once.
            pattern, copies = by_free_space[free_space].pop(), min(
                free_space // length, count
            )
            num_filled = min(pattern.count, count // copies)
            by_free_space[free_space - copies * length].append(
                pattern.extended(num_filled, length, copies)
            )
            if num_filled < pattern.count:
                by_free_space[free_space].append(
                    Pattern(pattern.count - num_filled, pattern.runs)
                )
            count -= num_filled * copies
    return [pattern for bucket in by_free_space[:capacity] for pattern in bucket]
