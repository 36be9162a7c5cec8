"""Optimal partitioning of a small ordered histogram into contiguous groups."""

from __future__ import annotations

import numpy as np


def range_sum_matrix(values: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry ``[i, j]`` is ``sum(values[i:j])`` for i <= j."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return prefix_sums[None, :] - prefix_sums[:, None]


def find_optimal_partition(cost: np.ndarray, max_groups: int) -> np.ndarray:
    """Return each bin's zero-based group in the minimum-cost partition into at most ``max_groups``.

    ``cost[i, j]`` is the cost of merging bins ``i:j`` into one group, or infinity if that is not
    allowed. Dynamic programming finds the exact optimum (Fisher 1958).
    """
    size = len(cost)
    cost = np.where(np.triu(np.ones((size, size), bool), 1), cost, np.inf)
    np.fill_diagonal(cost, 0)
    min_costs, backpointers = cost[0], []
    for _ in range(max_groups - 1):
        candidate_costs = min_costs[:, None] + cost
        backpointers.append(candidate_costs.argmin(axis=0))
        min_costs = candidate_costs.min(axis=0)
    boundaries = [size - 1]
    for group_starts in reversed(backpointers):
        boundaries.append(int(group_starts[boundaries[-1]]))
    return np.searchsorted(
        sorted(set(boundaries) - {0}), np.arange(size - 1), side="right"
    )
