"""Trace region boundaries within a single block."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from landloom.functions.masks import BLOCK_CELLS
from landloom.kernels import ragged
from landloom.kernels.linking import label_components, distance_to_tail
from landloom.kernels.neighbourhoods import cell_key
from landloom.model import Grid

# The block and its one-cell halo are stored as a flat, row-major array.
_WIDTH = BLOCK_CELLS + 2
# A cell's directed edges point east, south, west and north, clockwise from these corners.
_STEPS = np.array([1, _WIDTH, -1, -_WIDTH])
_CORNERS = np.array([(0, 0), (1, 0), (1, 1), (0, 1)])


def trace_block(
    block_x: int, block_y: int, *runs: pa.Array, grid: Grid
) -> Iterator[tuple]:
    """Yield (region, class_code, entry, exit, is_shell, points) for each boundary segment.

    `runs` holds the region, class_code, cy, cx_first and cx_last columns for the block and its
    halo. A segment follows its region clockwise from cell edge `entry` up to, but excluding, edge
    `exit`, where the next segment starts unless the two are equal. `is_shell` flags one segment
    per exterior ring. Where two cells touch only diagonally, the boundary turns around the cells
    outside the region, so no ring touches itself.
    """
    region, codes, cy, first, last = (column.to_numpy() for column in runs)
    left = block_x * BLOCK_CELLS - 1
    top = block_y * BLOCK_CELLS - 1
    first = np.maximum(first - left, 0)
    end = np.minimum(last + 1 - left, _WIDTH)
    regions, first_run, region_idx = np.unique(
        region, return_index=True, return_inverse=True
    )
    raster = np.full(_WIDTH * _WIDTH, -1)
    raster[ragged.ranges((cy - top) * _WIDTH + first, end - first)] = np.repeat(
        region_idx, end - first
    )

    interior = np.arange(len(raster)).reshape(_WIDTH, _WIDTH)[1:-1, 1:-1].reshape(-1, 1)
    is_border = (raster[interior] >= 0) & (
        raster[interior] != raster[interior + np.roll(_STEPS, 1)]
    )
    interior_idx, direction = np.nonzero(is_border)
    if not len(interior_idx):
        return
    cell = interior[interior_idx, 0]
    owner = raster[cell]
    next_cell = cell + _STEPS[direction]
    candidates = next_cell + _STEPS[direction - 1], next_cell, cell
    turn = np.argmax([raster[candidate] == owner for candidate in candidates], axis=0)
    edge = 4 * cell + direction
    next_edge = 4 * np.choose(turn, candidates) + (direction + turn - 1) % 4

    successor = np.searchsorted(edge, next_edge) % len(edge)
    has_successor = edge[successor] == next_edge
    segment = label_components(
        len(edge), np.flatnonzero(has_successor), successor[has_successor]
    )
    is_last = ~has_successor | (successor == segment) & ~np.isin(
        segment, segment[~has_successor]
    )
    order = ragged.order_by(segment, -distance_to_tail(successor, is_last))
    starts, sizes = ragged.groups(segment[order])

    def to_cell_coords(edges: np.ndarray) -> np.ndarray:
        return np.column_stack((edges // 4 % _WIDTH + left, edges // 4 // _WIDTH + top))

    def to_edge_keys(edges: np.ndarray) -> np.ndarray:
        return 4 * cell_key(*to_cell_coords(edges).T) + edges % 4

    # Emit a vertex at the start of each segment, after each turn, and at the end.
    is_vertex = ((turn != 1) | is_last)[order]
    bounds = ragged.offsets(is_vertex)[np.append(starts, len(order))]
    vertices = np.insert(next_edge[order[is_vertex]], bounds[:-1], edge[order[starts]])
    coords = np.column_stack(
        grid.corner(*(to_cell_coords(vertices) + _CORNERS[vertices % 4]).T)
    )
    entry_idx = order[starts]
    yield (
        regions[owner[entry_idx]],
        codes[first_run[owner[entry_idx]]],
        to_edge_keys(edge[entry_idx]),
        to_edge_keys(next_edge[order[starts + sizes - 1]]),
        to_edge_keys(edge[segment[entry_idx]]) == 4 * regions[owner[entry_idx]],
        ragged.to_list_array(
            np.diff(bounds) + 1,
            ragged.to_list_array(np.full(len(vertices), 2), coords.ravel()),
        ),
    )
