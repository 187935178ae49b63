"""Detect self-intersecting rings."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from landloom.kernels import ragged
from landloom.kernels.ragged import Rings

PAIRS_AT_ONCE = 1 << 18


def crosses_itself(column: pa.Array) -> pa.Array:
    """Return, per row, whether two edges of the same ring cross at a point interior to both.

    Consecutive edges are merged pairwise into a bounding volume hierarchy. A pair of nodes is only
    expanded if their bounding boxes overlap, which avoids testing all edge pairs of a large ring.
    """
    rings = Rings.from_arrow(column)
    endpoints = np.array(
        [[rings.x, rings.y], [rings.x[rings.following], rings.y[rings.following]]]
    )
    mins = endpoints.min(axis=0)
    maxs = endpoints.max(axis=0)
    sizes = rings.sizes
    levels, stack = [], []
    while (sizes > 1).any():
        ring = ragged.parent_indices(sizes)
        position = ragged.ranges(0, sizes)
        left = np.flatnonzero(position % 2 == 0)
        right = np.flatnonzero(position % 2)
        stack.append((len(levels), right - 1, right))
        levels.append((mins, maxs, ring, np.append(left, len(ring))))
        mins = np.minimum.reduceat(mins, left, 1)
        maxs = np.maximum.reduceat(maxs, left, 1)
        sizes = (sizes + 1) // 2

    has_crossing = np.zeros(len(column), bool)
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            stack += [(level, a[::2], b[::2]), (level, a[1::2], b[1::2])]
            continue
        mins, maxs, ring, _ = levels[level]
        overlaps = ((mins[:, a] < maxs[:, b]) & (mins[:, b] < maxs[:, a])).all(axis=0)
        is_candidate = overlaps & ~has_crossing[rings.owner[ring[a]]]
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            has_crossing[
                rings.owner[
                    ring[a[_straddles_edge(rings, a, b) & _straddles_edge(rings, b, a)]]
                ]
            ] = True
        elif len(a):
            child_offsets = levels[level - 1][3]
            for _ in range(2):
                n_children = child_offsets[a + 1] - child_offsets[a]
                a, b = np.repeat(b, n_children), ragged.ranges(
                    child_offsets[a], n_children
                )
            stack.append((level - 1, a, b))
    return pa.array(has_crossing)


def _straddles_edge(rings: Rings, edge: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return whether the endpoints of `other` strictly straddle the line through `edge`."""
    return (
        _orientation(rings, edge, other)
        * _orientation(rings, edge, rings.following[other])
        < 0
    )


def _orientation(rings: Rings, a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return which side of edge `a` vertex `p` is on, using exact arithmetic if near-collinear."""
    x, y, b = rings.x, rings.y, rings.following[a]
    left = (x[b] - x[a]) * (y[p] - y[a])
    right = (y[b] - y[a]) * (x[p] - x[a])
    side = np.sign(left - right)
    is_endpoint = (x[p] == x[b]) & (y[p] == y[b])
    for i in np.flatnonzero(
        (np.abs(left - right) < 1e-15 * np.abs(left + right)) & ~is_endpoint
    ):
        ax, ay, bx, by, px, py = (
            Fraction(c[k]) for k in (a[i], b[i], p[i]) for c in (x, y)
        )
        determinant = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        side[i] = (determinant > 0) - (determinant < 0)
    return side
