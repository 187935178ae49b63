"""Scanline rasterization: find the cell centres inside each polygon, as runs of equal patch masks.

Runtime and output size scale with a polygon's perimeter rather than its area.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from landloom.kernels import ragged
from landloom.kernels.ragged import Rings
from landloom.model import ROUNDING_TOLERANCE, Grid

CROSSINGS_AT_ONCE = 1 << 20


def patch_runs(column: pa.Array, grid: Grid, solid: bool) -> Iterator[tuple]:
    """Yield (row, py, px_first, px_last, mask) for a batch of rings.

    A cell centre is inside if the sum of the rings' winding numbers is nonzero or, when `solid`
    is set, if any individual ring has a nonzero winding number.
    """
    rings = Rings.from_arrow(column)
    u = (rings.x - grid.west) / grid.cell_size
    v = (grid.north - rings.y) / grid.cell_size
    # Interpolate each edge from its northern end so adjacent polygons compute identical crossings.
    edge_start = np.arange(len(u))
    is_southward = v < v[rings.following]
    top = np.where(is_southward, edge_start, rings.following)
    bottom = np.where(is_southward, rings.following, edge_start)
    centre_offset = 0.5 + ROUNDING_TOLERANCE / grid.cell_size
    first_row = np.ceil(v - centre_offset).astype(np.int64)

    for edge, cy in _iter_crossings(edge_start, first_row[top], first_row[bottom]):
        a, b = top[edge], bottom[edge]
        crossing = u[a] + np.maximum(cy + 0.5 - v[a], 0) * (u[b] - u[a]) / (v[b] - v[a])
        cx = np.ceil(crossing - centre_offset).astype(np.int64)
        ring = rings.ring[edge]
        winding_delta = np.where(is_southward[edge], 1, -1)
        if solid:
            ring, cy, cx, winding_delta = _entries_and_exits(
                ring, cy, cx, winding_delta
            )
        row, cy, cx, _ = _entries_and_exits(rings.owner[ring], cy, cx, winding_delta)
        yield _mask_runs(row, cy, cx)


def _iter_crossings(
    edge: np.ndarray, start: np.ndarray, end: np.ndarray
) -> Iterator[tuple]:
    """Pair each edge with the scanlines in [start, end), split into bands to limit memory use."""
    has_crossings = start < end
    edge = edge[has_crossings]
    start = start[has_crossings]
    end = end[has_crossings]
    if not len(edge):
        return
    counts = end - start
    split_row = (start.min() + end.max()) // 16 * 8
    if counts.sum() > CROSSINGS_AT_ONCE and split_row > start.min():
        yield from _iter_crossings(edge, start, np.minimum(end, split_row))
        yield from _iter_crossings(edge, np.maximum(start, split_row), end)
    else:
        yield np.repeat(edge, counts), ragged.ranges(start, counts)


def _entries_and_exits(shape, cy, cx, winding_delta) -> tuple:
    """Keep the crossings where a scanline enters (+1) or exits (-1) its shape."""
    order = ragged.order_by(shape, cy, cx)
    # Winding deltas sum to zero on each scanline, so one cumulative sum covers all scanlines.
    change = np.diff((np.cumsum(winding_delta[order]) != 0).astype(np.int64), prepend=0)
    transition_idx = order[change != 0]
    return (
        shape[transition_idx],
        cy[transition_idx],
        cx[transition_idx],
        change[change != 0],
    )


def _mask_runs(row, cy, cx) -> tuple:
    """Convert entry and exit crossings to runs of patch masks.

    Each crossing toggles the rest of its scanline: part of one patch, then whole bytes.
    """
    shift = ((cy & 7) * 8).astype(np.uint64)
    partial_byte = (0xFF << (cx & 7) & 0xFF).astype(np.uint64)
    toggles = np.column_stack(
        (partial_byte << shift, (partial_byte ^ 0xFF) << shift)
    ).ravel()
    px = np.column_stack((cx >> 3, (cx >> 3) + 1)).ravel()
    row, py = np.repeat(row, 2), np.repeat(cy >> 3, 2)

    order = ragged.order_by(row, py, px)
    px = px[order]
    masks = np.bitwise_xor.accumulate(toggles[order])
    run = np.flatnonzero((masks[:-1] != 0) & (px[:-1] < px[1:]))
    return (
        row[order[run]],
        py[order[run]],
        px[run],
        px[run + 1] - 1,
        masks[run].view(np.int64),
    )
