"""Two-dimensional dominance sum queries over weighted points."""

import numpy as np


def dominated_sums(x, y, weights, query_x, query_y) -> np.ndarray:
    """For each query, sum the weight rows of the points with x <= query_x and y <= query_y.

    Sorted by x, a query's candidates form a prefix. That range is narrowed by one bit of the y rank
    at a time, as in a wavelet matrix (Claude and Navarro, 2012), in O(n log n) time overall.
    """
    order = np.argsort(x)
    unique_y, rank = np.unique(y[order], return_inverse=True)
    weights = weights[order]
    rank_limit = np.searchsorted(unique_y, query_y, "right")
    end = np.searchsorted(x[order], query_x, "right")
    start = np.zeros_like(end)
    totals = np.zeros((len(end), weights.shape[1]), np.int64)

    for bit in reversed(range(len(unique_y).bit_length())):
        is_zero = rank >> bit & 1 == 0
        zeros_before = np.concatenate(([0], np.cumsum(is_zero)))
        partition_order = np.concatenate(
            (np.flatnonzero(is_zero), np.flatnonzero(~is_zero))
        )
        rank = rank[partition_order]
        weights = weights[partition_order]
        prefix_sums = np.vstack(
            (np.zeros_like(weights[:1]), np.cumsum(weights, axis=0))
        )
        limit_bit_set = rank_limit >> bit & 1 == 1
        totals += (
            prefix_sums[zeros_before[end]] - prefix_sums[zeros_before[start]]
        ) * limit_bit_set[:, None]
        start, end = (
            np.where(
                limit_bit_set,
                zeros_before[-1] + pos - zeros_before[pos],
                zeros_before[pos],
            )
            for pos in (start, end)
        )
    return totals
