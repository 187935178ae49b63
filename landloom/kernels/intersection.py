"""Vectorized intersection of polygon pairs by slab decomposition.

Horizontal lines through all vertices and crossings split the plane into slabs where no edges cross.
Between two adjacent edges of a slab both winding numbers are constant, so the intersection is a
set of trapezoids, regardless of ring orientation, overlaps or self-intersections.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from landloom.kernels import ragged
from landloom.kernels.linking import label_components, distance_to_tail
from landloom.kernels.ragged import Rings
from landloom.model import ROUNDING_TOLERANCE

VERTICES_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class _Crossings:
    """Edge segments in each slab, sorted west to east. Slab i lies between `lines` i and i + 1.

    Each line is encoded as the complex number row + y * 1j, which NumPy sorts by row, then by y.
    """

    lines: np.ndarray
    slab: np.ndarray
    edge: np.ndarray
    x_below: np.ndarray
    x_above: np.ndarray


def intersect(shapes: pa.Array, others: pa.Array) -> Iterator[tuple]:
    """Yield batches of (row, intersection area, first shape's area, intersection rings)."""
    vertex_counts = sum(
        np.bincount(rings.owner, rings.sizes, len(shapes)).astype(np.int64)
        for rings in map(Rings.from_arrow, (shapes, others))
    )
    for rows in ragged.chunk_slices(vertex_counts, VERTICES_PER_CHUNK):
        subject = Rings.from_arrow(shapes[rows])
        other = Rings.from_arrow(others[rows])
        yield np.arange(rows.start, rows.stop), *_intersect(subject, other)


def _intersect(subject: Rings, other: Rings) -> tuple:
    starts = subject.starts[ragged.groups(subject.owner)[0]]
    combined = Rings.concatenate([subject, other])
    row = combined.owner[combined.ring]
    # Use the subject polygon's first vertex as the origin to preserve floating-point precision.
    x0, y0 = subject.x[starts], subject.y[starts]
    combined = replace(combined, x=combined.x - x0[row], y=combined.y - y0[row])
    south, north = (
        ufunc.reduceat(combined.y[: len(subject.y)], starts)
        for ufunc in (np.minimum, np.maximum)
    )
    segments = _split_into_slabs(
        combined, row + 1j * np.clip(combined.y, south[row], north[row])
    )

    winding_delta = np.sign(combined.y[combined.following] - combined.y)[segments.edge]
    is_subject_edge = segments.edge < len(subject.y)
    in_subject = np.cumsum(winding_delta * is_subject_edge) != 0
    in_both = in_subject & (np.cumsum(winding_delta * ~is_subject_edge) != 0)
    widths = np.diff(segments.x_below + segments.x_above, append=0) / 2
    areas = widths * np.diff(segments.lines.imag)[segments.slab]
    rows = row[segments.edge]

    # Coincident edges, such as shared borders, enclose no area, so ignore the gaps between them.
    gaps = np.flatnonzero(
        (widths > ROUNDING_TOLERANCE) | (np.diff(segments.slab, append=-1) != 0)
    )
    boundary = gaps[np.diff(in_both[gaps], prepend=False)]
    rings = _build_rings(segments, boundary, in_both[boundary], rows[boundary])
    vertex_rows = rings.owner[rings.ring]
    rings = replace(rings, x=rings.x + x0[vertex_rows], y=rings.y + y0[vertex_rows])
    rings = rings.thinned(
        (rings.x != rings.x[rings.following]) | (rings.y != rings.y[rings.following])
    )
    return (
        *(
            np.bincount(rows[inside], areas[inside], len(starts))
            for inside in (in_both, in_subject)
        ),
        rings.to_arrow(np.bincount(rings.owner, minlength=len(starts))),
    )


def _split_into_slabs(rings: Rings, levels: np.ndarray) -> _Crossings:
    """Split edges at the `levels` of all vertices, then wherever adjacent segments cross."""
    vertex = np.arange(len(rings.y))
    is_ascending = rings.y < rings.y[rings.following]
    low = np.where(is_ascending, vertex, rings.following)
    high = np.where(is_ascending, rings.following, vertex)

    def interpolate_x(edge: np.ndarray, y: np.ndarray) -> np.ndarray:
        a, b = low[edge], high[edge]
        t = (y - rings.y[a]) / (rings.y[b] - rings.y[a])
        return np.where(t == 1, rings.x[b], rings.x[a] + t * (rings.x[b] - rings.x[a]))

    lines = np.sort(np.unique(levels))
    while True:
        line = np.searchsorted(lines, levels)
        counts = line[high] - line[low]
        edge, slab = np.repeat(vertex, counts), ragged.ranges(line[low], counts)
        below = interpolate_x(edge, lines.imag[slab])
        above = interpolate_x(edge, lines.imag[slab + 1])
        order = np.lexsort((below + above, slab))
        segments = _Crossings(
            lines, slab[order], edge[order], below[order], above[order]
        )

        below = np.diff(segments.x_below)
        above = np.diff(segments.x_above)
        crossings = np.flatnonzero(
            (np.diff(segments.slab) == 0)
            & (np.minimum(below, above) < -ROUNDING_TOLERANCE)
        )
        bottom = lines[segments.slab[crossings]]
        top = lines[segments.slab[crossings] + 1]
        new_lines = bottom + (top - bottom) * (
            below[crossings] / (below[crossings] - above[crossings])
        )
        if not len(new_lines := new_lines[(bottom < new_lines) & (new_lines < top)]):
            return segments
        lines = np.sort(np.union1d(lines, new_lines))


def _build_rings(
    segments: _Crossings, boundary: np.ndarray, is_west: np.ndarray, rows: np.ndarray
) -> Rings:
    """Link boundary segments into rings.

    Western boundaries are directed upward, and endpoints on each line are paired from west to east.
    """
    endpoints = [
        (
            segments.slab[boundary] + is_top,
            np.where(is_top, segments.x_above[boundary], segments.x_below[boundary]),
        )
        for is_top in (~is_west, is_west)
    ]
    outgoing, incoming = (np.lexsort((x, line)) for line, x in endpoints)
    successor = np.empty(len(boundary), np.int64)
    successor[incoming] = outgoing

    ring = label_components(len(boundary), incoming, outgoing)
    order = ragged.order_by(ring, -distance_to_tail(successor, successor == ring))
    starts, sizes = ragged.groups(ring[order])
    line, x = (np.column_stack(pair)[order].ravel() for pair in zip(*endpoints))
    rings = Rings(x, segments.lines.imag[line], 2 * sizes, rows[order[starts]])
    # Drop the collinear vertices where an edge continues into the next slab.
    edge = segments.edge[boundary]
    is_corner = np.ones(len(x), bool)
    collinear = 2 * np.flatnonzero((edge == edge[successor])[order]) + 1
    is_corner[collinear] = is_corner[rings.following[collinear]] = False
    return rings.thinned(is_corner)
