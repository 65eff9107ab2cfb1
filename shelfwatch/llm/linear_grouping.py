"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981).

Large items are sorted by length, split into groups of equal cardinality and rounded up to their group's maximum. With
so few distinct sizes, finding the best mix of bin configurations is a small linear programme. The actual items are
then assigned to the rounded slots, and the small items fill the remaining space using best-fit decreasing.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# An item is large if its length exceeds capacity / LARGE_DIVISOR.
LARGE_DIVISOR = 6
GROUPS = 32

_TOLERANCE = 1e-9


def round_up_sizes(
    lengths: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round each length up to its group's maximum and return the distinct sizes, ascending, with their counts."""
    descending = np.sort(lengths)[::-1]
    group_size = -(-len(lengths) // num_groups)
    return np.unique(
        descending[np.arange(len(lengths)) // group_size * group_size],
        return_counts=True,
    )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the item count per size that maximises a bin's value."""
    values = np.zeros(capacity + 1)
    choices = np.zeros(capacity + 1, int)
    # Capacities that differ by less than the smallest size are independent, so solve them in one vectorised step.
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        remainders = capacities[:, None] - sizes
        candidates = np.where(
            remainders >= 0, values[np.maximum(remainders, 0)] + prices, -np.inf
        )
        values[capacities], choices[capacities] = np.maximum(
            candidates.max(axis=1), 0
        ), candidates.argmax(axis=1)
    configuration = np.zeros(len(sizes), int)
    free_space = capacity
    while values[free_space] > 0:
        configuration[choices[free_space]] += 1
        free_space -= sizes[choices[free_space]]
    return configuration


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (rows of counts per size) and fractional bin counts that meet the demands optimally.

    Uses the simplex method with Gilmore-Gomory column generation. The iteration limit guards against cycling. Every
    iterate is feasible, so reaching the limit may use extra bins but never drops items.
    """
    basis = np.diag(capacity // sizes)
    for _ in range(50 * len(sizes)):
        inverse = np.linalg.inv(basis.T)
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + 1e-6:
            break
        bin_counts = inverse @ demands
        direction = inverse @ entering
        leaving_candidates = np.flatnonzero(direction > _TOLERANCE)
        basis[
            leaving_candidates[
                np.argmin(
                    bin_counts[leaving_candidates] / direction[leaving_candidates]
                )
            ]
        ] = entering
    return basis, np.maximum(np.linalg.solve(basis.T, demands), 0)


def _plan_bins(
    lengths: np.ndarray, capacity: int, num_groups: int
) -> Iterator[list[int]]:
    """Yield the slot sizes, largest first, of each whole bin in the LP solution for the large ``lengths``."""
    if len(lengths):
        sizes, demands = round_up_sizes(lengths, num_groups)
        configurations, bin_counts = solve_configuration_lp(sizes, demands, capacity)
        patterns = [
            np.repeat(sizes, counts)[::-1].tolist() for counts in configurations
        ]
        for pattern, count in sorted(zip(patterns, bin_counts), reverse=True):
            yield from [pattern] * int(count + _TOLERANCE)


class _SizeBuckets:
    """Item or bin ids bucketed by size. The bin capacity bounds the number of distinct sizes."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._things: defaultdict[int, list[int]] = defaultdict(list)

    def add(self, size: int, entry_id: int) -> None:
        if not self._things[size]:
            bisect.insort(self._sizes, size)
        self._things[size].append(entry_id)

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        bucket = self._things[self._sizes[index]]
        if len(bucket) == 1:
            del self._sizes[index]
        return bucket.pop()

    def take_largest(self, at_most: int) -> int | None:
        return self._take(bisect.bisect_right(self._sizes, at_most) - 1)

    def take_smallest(self, at_least: int) -> int | None:
        return self._take(bisect.bisect_left(self._sizes, at_least))


def pack_lengths(
    lengths: np.ndarray, capacity: int, num_groups: int = GROUPS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and its offset in that bin. Lengths must be between 0 and ``capacity``."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must be between 0 and {capacity}")
    bin_ids = np.full(len(lengths), -1)
    offsets = np.zeros(len(lengths), np.int64)
    sizes, bin_loads = lengths.tolist(), []

    def assign_to_bin(item: int, bin_id: int) -> None:
        if bin_id == len(bin_loads):
            bin_loads.append(0)
        bin_ids[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += sizes[item]

    large_items = np.flatnonzero(lengths * LARGE_DIVISOR > capacity)
    unassigned = _SizeBuckets()
    for item in large_items.tolist():
        unassigned.add(sizes[item], item)
    for slots in _plan_bins(lengths[large_items], capacity, num_groups):
        # Carry unused space over to the next slot, which recovers most of the space lost by rounding up.
        bin_id, free_space = len(bin_loads), capacity - sum(slots)
        for slot in slots:
            free_space += slot
            while (item := unassigned.take_largest(at_most=free_space)) is not None:
                assign_to_bin(item, bin_id)
                free_space -= sizes[item]

    # Use best-fit decreasing for the small items and the few large ones left over from fractional bins.
    open_bins = _SizeBuckets()
    for bin_id, load in enumerate(bin_loads):
        open_bins.add(capacity - load, bin_id)
    for item in sorted(
        np.flatnonzero(bin_ids < 0).tolist(), key=lambda item: -sizes[item]
    ):
        if (bin_id := open_bins.take_smallest(at_least=sizes[item])) is None:
            bin_id = len(bin_loads)
        assign_to_bin(item, bin_id)
        open_bins.add(capacity - bin_loads[bin_id], bin_id)
    return bin_ids, offsets
