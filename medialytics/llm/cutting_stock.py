"""Solve the cutting-stock problem for a histogram of sizes by column generation (Gilmore and Gomory 1961).

The running time depends on the number of distinct sizes, not the number of items.
"""

from collections import Counter

import numpy as np

# The sizes of the items in one bin, largest first.
Pattern = tuple[int, ...]

_TOLERANCE = 1e-7
_PIVOTS_PER_SIZE = 30


def plan_bins(
    demand: dict[int, int], capacity: int, gap: float = 5e-4
) -> Counter[Pattern]:
    """Return the number of bins to fill with each pattern so that the demand is met exactly.

    ``demand`` maps each size to its item count. The LP solution is rounded down, and the remaining items,
    at most a few per size, are packed by best-fit decreasing.
    """
    sizes = np.array(sorted(demand, reverse=True), np.int64)
    remaining = np.array([demand[size] for size in sizes], np.int64)
    columns, amounts = solve_relaxation(sizes, remaining, capacity, gap)
    bins = Counter()
    for rounded in (np.floor(amounts + _TOLERANCE), amounts % 1 > _TOLERANCE):
        for index in np.argsort(-(amounts % 1), kind="stable"):
            column = columns[:, index]
            count = int(
                min(rounded[index], (remaining[column > 0] // column[column > 0]).min())
            )
            bins[tuple(np.repeat(sizes, column).tolist())] += count
            remaining -= count * column
    return bins + Counter(_best_fit_decreasing(np.repeat(sizes, remaining), capacity))


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns as columns of item counts and a fractional bin count for each.

    Uses the revised simplex method. It starts from single-size patterns, prices items by their duals, and
    pivots in the patterns whose knapsack value exceeds the cost of a bin. It stops once the bin count is
    provably within the relative ``gap`` of the optimum. Every basis is feasible, so it can also stop at a
    pivot limit on the rare histogram that converges very slowly.
    """
    basis = np.diag(np.minimum(capacity // sizes, demand))
    inverse = np.diag(1 / basis.diagonal())
    update_buffer = np.empty(basis.shape)
    # Perturb the demand slightly to prevent cycling on degenerate pivots.
    amounts = inverse @ (
        demand + np.random.default_rng(0).uniform(1e-5, 2e-5, len(sizes))
    )
    lower_bound, pivots = sizes @ demand / capacity, 0
    while amounts.sum() > lower_bound * (1 + gap) and pivots < _PIVOTS_PER_SIZE * len(
        sizes
    ):
        duals = inverse.sum(axis=0)
        candidates = find_best_patterns(
            sizes, _smooth_duals(duals, sizes / capacity), capacity
        )
        if (candidates @ duals).max() <= 1 + gap:
            candidates = find_best_patterns(sizes, duals, capacity)
            lower_bound = max(lower_bound, duals @ demand / (candidates @ duals).max())
        # Normalize gains by item count: patterns with many small items gain most but allow the smallest steps.
        item_counts = candidates.sum(axis=1)
        if (best_gain := ((candidates @ duals - 1) / item_counts).max()) <= _TOLERANCE:
            break
        while (gains := (candidates @ duals - 1) / item_counts).max() > best_gain / 4:
            entering = candidates[gains.argmax()]
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (amounts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = amounts[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row, out=update_buffer)
            amounts -= step * direction
            duals -= (entering @ duals - 1) * pivot_row
            basis[:, leaving], inverse[leaving], amounts[leaving] = (
                entering,
                pivot_row,
                step,
            )
            pivots += 1
    return basis, np.linalg.solve(basis, demand).clip(min=0)


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack and return, for each size, the item counts of the best pattern containing it."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = prices.clip(min=0)
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, np.int64)
    for free_space in range(1, capacity + 1):
        candidate_values = best_value[:free_space] + price_by_size[free_space:0:-1]
        remainder = candidate_values.argmax()
        best_value[free_space], last_size[free_space] = (
            candidate_values[remainder],
            free_space - remainder,
        )
    counts = np.zeros((len(sizes), capacity + 1))
    pattern_indices = np.arange(len(sizes))
    free_space = capacity - sizes
    while free_space.any():
        counts[pattern_indices, last_size[free_space]] += 1
        free_space = free_space - last_size[free_space]
    return counts[:, sizes] * (prices > 0) + np.eye(len(sizes))


def _smooth_duals(duals: np.ndarray, relative_sizes: np.ndarray) -> np.ndarray:
    """Smooth the duals towards those of a zero-waste solution, slightly penalizing patterns with many items.

    Early duals oscillate, and the patterns they favour soon leave the basis again (Wentges 1997).
    """
    return 0.02 * duals + 0.98 * relative_sizes - 1e-4


def _best_fit_decreasing(items: np.ndarray, capacity: int) -> list[Pattern]:
    """Pack each item into the fullest bin that fits it. ``items`` must be sorted largest first."""
    bins_by_space = [[] for _ in range(capacity + 1)]
    for size in items.tolist():
        free_space = next(
            (
                free_space
                for free_space in range(size, capacity)
                if bins_by_space[free_space]
            ),
            capacity,
        )
        bins_by_space[free_space - size].append(
            (*(bins_by_space[free_space].pop() if free_space < capacity else ()), size)
        )
    return [pattern for patterns in bins_by_space for pattern in patterns]
