"""Column generation solver for the cutting-stock problem on a histogram of sizes (Gilmore and Gomory, 1961).

A *pattern* specifies how many items of each size share one bin. The linear program chooses how often to use each
pattern so that all demand is met with the fewest bins. Its size depends on the bin capacity, not the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

TOLERANCE = 1e-6

Pattern = tuple[int, ...]


def solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal value and one chosen item's index (-1 if empty) for each knapsack size up to ``capacity``.

    ``sizes`` must be sorted in ascending order. Ties are broken in favour of the largest item.
    """
    best_values = np.zeros(capacity + 1)
    best_items = np.full(capacity + 1, -1)
    for subcapacity in range(sizes[0], capacity + 1):
        num_fitting = np.searchsorted(sizes, subcapacity, "right")
        candidate_values = (
            best_values[subcapacity - sizes[:num_fitting]] + prices[:num_fitting]
        )
        best_idx = num_fitting - 1 - candidate_values[::-1].argmax()
        if candidate_values[best_idx] > 0:
            best_values[subcapacity], best_items[subcapacity] = (
                candidate_values[best_idx],
                best_idx,
            )
    return best_values, best_items


def _build_greedy_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis with one pattern per column. Each pattern greedily takes the largest items that fit
    and is used until the demand for one of its sizes is exhausted.
    """
    patterns = np.zeros((len(sizes), len(sizes)))
    unmet_demand = demand.astype(float)
    active_idx = np.arange(len(sizes))
    for pattern in patterns.T:
        free_space = capacity
        while num_fitting := np.searchsorted(sizes[active_idx], free_space, "right"):
            largest_idx = active_idx[num_fitting - 1]
            pattern[largest_idx], free_space = divmod(free_space, sizes[largest_idx])
        used_idx = np.flatnonzero(pattern)
        exhausted_idx = used_idx[(unmet_demand[used_idx] / pattern[used_idx]).argmin()]
        unmet_demand -= pattern * unmet_demand[exhausted_idx] / pattern[exhausted_idx]
        active_idx = active_idx[active_idx != exhausted_idx]
    return patterns


def _best_patterns_per_size(
    sizes: np.ndarray, best_items: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a row of item counts per size: one item of that size plus the optimal packing of the remaining space."""
    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfinished := np.flatnonzero(best_items[free_space] >= 0)):
        next_items = best_items[free_space[unfinished]]
        patterns[unfinished, next_items] += 1
        free_space[unfinished] -= sizes[next_items]
    return patterns


class _SimplexBasis:
    """Simplex state: the patterns in the basis, their usage counts and the dual price of each size."""

    def __init__(self, patterns: np.ndarray, demand: np.ndarray):
        self.patterns = patterns
        self._inverse = np.linalg.inv(patterns)
        self.uses = np.maximum(self._inverse @ demand, 0)
        self.prices = self._inverse.sum(axis=0)

    def improve(self, candidates: np.ndarray) -> None:
        """Pivot in the candidate with the highest dual value until none exceeds the cost of one bin."""
        pattern_idx, item_idx = candidates.nonzero()
        counts = candidates[pattern_idx, item_idx]
        while (
            pattern_values := np.bincount(pattern_idx, counts * self.prices[item_idx])
        ).max() > 1 + TOLERANCE:
            self._enter(candidates[pattern_values.argmax()], pattern_values.max() - 1)

    def _enter(self, pattern: np.ndarray, gain: float) -> None:
        item_idx = np.flatnonzero(pattern)
        direction = self._inverse[:, item_idx] @ pattern[item_idx]
        eligible_rows = np.flatnonzero(direction > TOLERANCE)
        leaving = eligible_rows[
            (self.uses[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        changed_rows = np.flatnonzero(abs(direction) > TOLERANCE**2)
        self._inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.prices -= gain * pivot_row
        self._inverse[leaving], self.uses[leaving], self.patterns[:, leaving] = (
            pivot_row,
            step,
            pattern,
        )


def solve_relaxation(
    demand: Mapping[int, int], capacity: int, gap: float = 1e-3
) -> list[tuple[Pattern, float]]:
    """Solve the LP relaxation to within ``1 + gap`` times the optimum, returning patterns and fractional bin counts.

    A single knapsack table prices the best pattern containing each size. The lower bound on the optimum comes from
    the total item size, or from the dual prices scaled down until no pattern's value exceeds the cost of one bin.
    """
    sizes, quantities = np.array(sorted(demand.items())).T
    # Perturb the demands: equal values would tie in the ratio test, which can make the simplex method cycle.
    quantities = quantities + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    basis = _SimplexBasis(
        _build_greedy_patterns(sizes, quantities, capacity), quantities
    )
    lower_bound = sizes @ quantities / capacity
    while True:
        best_values, best_items = solve_unbounded_knapsack(
            sizes, basis.prices, capacity
        )
        lower_bound = max(lower_bound, basis.uses.sum() / best_values[capacity])
        basis.improve(_best_patterns_per_size(sizes, best_items, capacity))
        if basis.uses.sum() <= lower_bound * (1 + gap):
            patterns = (
                tuple(np.repeat(sizes, counts).tolist())
                for counts in basis.patterns.T.astype(int)
            )
            return list(zip(patterns, basis.uses.tolist()))


def _best_fit_decreasing(items: Counter, capacity: int) -> list[Pattern]:
    sorted_sizes = sorted(items.elements(), reverse=True)
    bins = [[] for _ in sorted_sizes]
    free_space = np.full(len(sorted_sizes), capacity)
    for size in sorted_sizes:
        best_bin = np.where(free_space >= size, free_space, capacity + 1).argmin()
        bins[best_bin].append(size)
        free_space[best_bin] -= size
    return [tuple(reversed(contents)) for contents in bins if contents]


def plan_bins(demand: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return integer bin counts per pattern that exactly meet the demand for each size.

    The LP solution is rounded down. The remainder, less than one bin per pattern, is packed by best-fit decreasing.
    """
    if not all(0 < size <= capacity for size in demand):
        raise ValueError(f"sizes must be from 1 to {capacity}")
    plan, unmet_demand = Counter(), Counter(demand)
    for pattern, fractional_bins in (
        solve_relaxation(demand, capacity) if demand else []
    ):
        size_counts = Counter(pattern)
        num_bins = min(
            int(fractional_bins + TOLERANCE),
            *(unmet_demand[size] // count for size, count in size_counts.items()),
        )
        plan[pattern] += num_bins
        unmet_demand.subtract(
            {size: count * num_bins for size, count in size_counts.items()}
        )
    return plan + Counter(_best_fit_decreasing(unmet_demand, capacity))
