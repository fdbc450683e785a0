"""Solve the cutting-stock problem for a length histogram with Gilmore-Gomory column generation.

A *pattern* gives the number of items of each length in one bin. The linear program chooses how
often to use each pattern; its size depends only on the capacity, not on the number of items.
"""

from collections import Counter

import numpy as np

_TOLERANCE = 1e-7
# Column generation stops when no plan can save more than this fraction of the bins.
_OPTIMALITY_GAP = 1e-4

Pattern = tuple[int, ...]


def _solve_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each length, return the highest-value pattern containing it, as a row of counts."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(lengths)))
    for sub_capacity in range(lengths[0], capacity + 1):
        n_fitting = np.searchsorted(lengths, sub_capacity, "right")
        values = best_values[sub_capacity - lengths[:n_fitting]] + prices[:n_fitting]
        item = values.argmax()
        if values[item] > 0:
            best_values[sub_capacity] = values[item]
            best_patterns[sub_capacity] = best_patterns[sub_capacity - lengths[item]]
            best_patterns[sub_capacity, item] += 1
    return best_patterns[capacity - lengths] + np.eye(len(lengths))


def _best_fill_pattern(
    lengths: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern that contains the longest remaining item, using subset sum."""
    pattern = np.zeros(len(lengths), np.int64)
    longest = np.flatnonzero(remaining)[-1]
    pattern[longest] = 1
    free_space = capacity - int(lengths[longest])
    items = np.repeat(
        np.arange(len(lengths)), np.minimum(remaining - pattern, free_space // lengths)
    )[::-1]
    # Bit s of reachable[i] is set if a subset of the first i items sums to s.
    reachable = [1]
    for length in lengths[items].tolist():
        reachable.append((reachable[-1] | reachable[-1] << length) % (2 << free_space))
    target_sum = reachable.pop().bit_length() - 1
    for item, sums_without_item in zip(items[::-1].tolist(), reversed(reachable)):
        if not sums_without_item >> target_sum & 1:
            pattern[item] += 1
            target_sum -= int(lengths[item])
    return pattern


def _simplex_direction(basis_inverse: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """Express a pattern as a linear combination of the basis patterns."""
    nonzero = np.flatnonzero(pattern)
    return (basis_inverse[:, nonzero] * pattern[nonzero]).sum(axis=1)


def _pivot(basis_inverse: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    """Update the basis inverse in place, replacing ``leaving`` with the entering pattern."""
    pivot_row = basis_inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**1.5)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    basis_inverse[leaving] = pivot_row


def _initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a basis greedily, using each best-fill pattern until one of its lengths is exhausted.

    The inverse is built by pivots, since LAPACK's threads can stall for minutes on a busy machine.
    """
    remaining = demand.copy()
    patterns = np.eye(len(lengths))
    basis_inverse = np.eye(len(lengths))
    for _ in lengths:
        pattern = _best_fill_pattern(
            lengths, np.ceil(remaining).astype(np.int64), capacity
        )
        nonzero = np.flatnonzero(pattern)
        bottleneck = nonzero[(remaining[nonzero] / pattern[nonzero]).argmin()]
        remaining -= remaining[bottleneck] / pattern[bottleneck] * pattern
        remaining[nonzero] = remaining[nonzero].clip(min=_TOLERANCE)
        remaining[bottleneck] = 0
        patterns[bottleneck] = pattern
        _pivot(basis_inverse, _simplex_direction(basis_inverse, pattern), bottleneck)
    return patterns, basis_inverse


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation. Return patterns, as rows of counts, and their fractional usage.

    ``lengths`` must be ascending. The revised simplex method passes its dual prices to the knapsack
    subproblem, whose patterns enter the basis while their value exceeds the cost of one bin. It
    stops when a lower bound (total length or Farley's) shows that no plan meets the demand with
    significantly fewer bins.
    """
    # Perturb the demand to keep the simplex method from cycling among degenerate bases.
    demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(demand))
    patterns, basis_inverse = _initial_basis(lengths, demand, capacity)
    usage = _simplex_direction(basis_inverse, demand).clip(min=0)
    lower_bound = demand @ lengths / capacity
    while True:
        prices = basis_inverse.sum(axis=0)
        columns = _solve_knapsack(lengths, prices, capacity)
        column_values = (columns * prices).sum(axis=1)
        lower_bound = max(lower_bound, usage.sum() / column_values.max())
        if usage.sum() <= max(
            lower_bound * (1 + _OPTIMALITY_GAP), np.ceil(lower_bound)
        ):
            return patterns.astype(np.int64), usage

        for entering in columns[np.argsort(-column_values)]:
            direction = _simplex_direction(basis_inverse, entering)
            if direction.sum() <= 1 + _OPTIMALITY_GAP / 2:
                continue
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (usage[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step = usage[leaving] / direction[leaving]
            _pivot(basis_inverse, direction, leaving)
            usage = (usage - step * direction).clip(min=0)
            usage[leaving], patterns[leaving] = step, entering


def plan_bins(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return the bin count for each combination of lengths, packing every item exactly once.

    The fractional solution is rounded down. This leaves less than one bin per pattern unpacked,
    and those few items are packed greedily with best-fill patterns.
    """
    plan: Counter[Pattern] = Counter()
    if not histogram:
        return plan
    lengths, remaining = np.array(sorted(histogram.items()), np.int64).T.copy()

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        nonzero = np.flatnonzero(pattern)
        n_bins = int(min(max_bins, (remaining[nonzero] // pattern[nonzero]).min()))
        if n_bins:
            plan[tuple(np.repeat(lengths, pattern).tolist())] += n_bins
            remaining[nonzero] -= n_bins * pattern[nonzero]

    for pattern, usage in zip(*solve_relaxation(lengths, remaining, capacity)):
        allocate_bins(pattern, usage + 0.01)
    while remaining.any():
        allocate_bins(_best_fill_pattern(lengths, remaining, capacity), np.inf)
    return plan
