"""Clip rings to the cells of a quadtree (Sutherland and Hodgman, 1974).

Each level clips the output of its parent level, so a large ring's vertices are processed once per
level rather than once per cell. Here y increases southward, matching the cell row indices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from landloom.kernels import ragged
from landloom.kernels.ragged import Rings

VERTICES_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class ClippedRings:
    """Rings that have each been clipped to a single grid cell.

    `rings.owner` is the index of each clipped ring's source ring, `square` holds its cell's column
    and row, and `origin` holds the grid origin in the coordinates of each source ring.
    """

    rings: Rings
    square: np.ndarray
    origin: np.ndarray
    side: float

    @classmethod
    def within(
        cls, rings: Rings, cells: np.ndarray, origin: np.ndarray, side: float
    ) -> ClippedRings:
        """Clip each ring to its corresponding grid cell."""
        rings = replace(rings, owner=np.arange(len(rings)))
        for axis in (0, 1):
            for offset, sign in ((0, -1), (1, 1)):
                line = (origin[axis] + (cells[axis] + offset) * side)[rings.owner]
                rings, _ = _clip(rings, axis, line, sign)
        return cls(rings, cells[:, rings.owner], origin, side)

    def take(self, mask: np.ndarray) -> ClippedRings:
        if mask.all():
            return self
        return replace(self, rings=self.rings.take(mask), square=self.square[:, mask])

    def quartered(self) -> ClippedRings:
        """Subdivide each cell into quadrants and clip its rings to them."""
        rings = self.rings
        cells = self.square * 2
        side = self.side / 2
        for axis in (0, 1):
            coords = (rings.x, rings.y)[axis]
            line = self.origin[axis, rings.owner] + (cells[axis] + 1) * side
            in_upper = rings.per_ring(np.maximum, coords) > line
            needs_split = in_upper & (rings.per_ring(np.minimum, coords) < line)
            lower_cells = cells[:, needs_split]
            cells[axis] += in_upper
            if needs_split.any():
                straddling = rings.take(needs_split)
                lower, has_lower = _clip(straddling, axis, line[needs_split], 1)
                upper, has_upper = _clip(straddling, axis, line[needs_split], -1)
                rings = Rings.concatenate([rings.take(~needs_split), lower, upper])
                cells = np.hstack(
                    (
                        cells[:, ~needs_split],
                        lower_cells[:, has_lower],
                        cells[:, needs_split][:, has_upper],
                    )
                )
        return ClippedRings(rings, cells, self.origin, side)


def _clip(
    rings: Rings, axis: int, line: np.ndarray, sign: int
) -> tuple[Rings, np.ndarray]:
    """Clip rings to sign * (coordinate - line) <= 0 and return them with a non-empty mask."""
    u, v = (rings.x, rings.y) if axis == 0 else (rings.y, rings.x)
    bound = np.repeat(line, rings.sizes)
    side = np.sign(u - bound) * sign
    inside = side <= 0
    if inside.all():
        return rings, np.ones(len(rings), bool)
    crosses = side * side[rings.following] < 0

    edge = np.flatnonzero(crosses)
    is_ascending = u[edge] < bound[edge]
    a = np.where(is_ascending, edge, rings.following[edge])
    b = np.where(is_ascending, rings.following[edge], edge)
    intersection_v = v[a] + (bound[a] - u[a]) * (v[b] - v[a]) / (u[b] - u[a])

    n_emitted = inside.astype(np.int64) + crosses
    clipped_u = np.repeat(u, n_emitted)
    clipped_v = np.repeat(v, n_emitted)
    output_index = np.cumsum(n_emitted)[edge] - 1
    clipped_u[output_index], clipped_v[output_index] = bound[edge], intersection_v
    sizes = rings.per_ring(np.add, n_emitted)
    non_empty = sizes > 0
    x, y = (clipped_u, clipped_v) if axis == 0 else (clipped_v, clipped_u)
    return Rings(x, y, sizes[non_empty], rings.owner[non_empty]), non_empty


def cut_panes(
    column: pa.Array,
    pane_x: pa.Array,
    pane_y: pa.Array,
    corner: tuple[float, float],
    side: float,
    levels: int,
) -> Iterator[tuple]:
    """Yield batches of (input row, grid column, grid row, rings) for the cells polygons occupy.

    Each polygon is clipped only within its pane: the 2^levels by 2^levels cells identified by
    `pane_x` and `pane_y`.
    """
    rings = Rings.from_arrow(column)
    rings = replace(rings, y=-rings.y)
    panes = np.array([pane_x, pane_y])
    width, height = (
        np.minimum(
            (rings.per_ring(np.maximum, c) - rings.per_ring(np.minimum, c)) / side,
            2**levels,
        )
        for c in (rings.x, rings.y)
    )
    vertex_estimates = np.bincount(
        rings.owner, rings.sizes + 4 * (width + 1) * (height + 1)
    )

    for rows in ragged.chunk_slices(
        vertex_estimates.astype(np.int64), VERTICES_PER_CHUNK
    ):
        chunk = rings.take(
            np.arange(*np.searchsorted(rings.owner, (rows.start, rows.stop)))
        )
        origin = np.tile([[corner[0]], [-corner[1]]], len(chunk))
        clipped = ClippedRings.within(
            chunk, panes[:, chunk.owner], origin, side * 2**levels
        )
        for _ in range(levels):
            clipped = clipped.quartered()
        clipped = clipped.take(clipped.rings.sizes >= 3)

        keys = (chunk.owner[clipped.rings.owner], *clipped.square)
        order = ragged.order_by(*keys)
        starts, sizes = ragged.groups(*(key[order] for key in keys))
        sorted_rings = clipped.rings.take(order)
        yield *(key[order[starts]] for key in keys), replace(
            sorted_rings, y=-sorted_rings.y
        ).to_arrow(sizes)
