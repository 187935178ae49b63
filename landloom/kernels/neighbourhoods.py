"""Neighbourhood operations on a single raster block."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from landloom.kernels import ragged
from landloom.kernels.linking import label_components

# Cell coordinates must be within this bound to pack into one BIGINT; the default grid needs 2^21.
CELL_LIMIT = 1 << 30

_NEIGHBOUR_OFFSETS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx]


def fill_gaps(raster: np.ndarray, passes: int, quorum: int) -> Iterator[tuple]:
    """Fill gaps in `raster` in place, yielding (pass, rows, columns, values) for each pass.

    A nodata cell (-1) with data in at least `quorum` of its eight neighbours is filled with their
    mode, breaking ties by lowest value.
    """
    size = len(raster)
    for pass_number in range(1, passes + 1):
        has_data = (raster >= 0).view(np.int8)
        n_neighbours = sum(
            has_data[1 + dy : size - 1 + dy, 1 + dx : size - 1 + dx]
            for dy, dx in _NEIGHBOUR_OFFSETS
        )
        rows, columns = (
            np.array(np.nonzero((n_neighbours >= quorum) & (raster[1:-1, 1:-1] < 0)))
            + 1
        )
        if not len(rows):
            return
        neighbours = np.sort(
            [raster[rows + dy, columns + dx] for dy, dx in _NEIGHBOUR_OFFSETS], axis=0
        )
        counts = (neighbours[:, None] == neighbours).sum(axis=0) * (neighbours >= 0)
        fill_values = neighbours[counts.argmax(axis=0), np.arange(len(rows))]
        raster[rows, columns] = fill_values
        yield pass_number, rows, columns, fill_values


def cell_key(cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
    """Pack cell coordinates into an integer key that sorts by cy, then cx."""
    return cy * 2 * CELL_LIMIT + cx + CELL_LIMIT


def fragments(
    raster: np.ndarray, classes: np.ndarray, corner: tuple[int, int], small: int
) -> tuple:
    """Find the fragments (4-connected components of equal-valued cells) within one block.

    The output columns are: the fragment ID, which is the key of its first cell; its class code,
    cell count and perimeter; its four bounds; its runs; the keys of its cell edges on the block
    boundary; and, if it has fewer than `small` cells, the IDs of adjacent fragments.
    """
    if max(map(abs, corner)) + len(raster) > CELL_LIMIT:
        raise ValueError(f"cell {corner} is too far from the grid's corner")
    size, has_data = len(raster), raster >= 0
    is_run_start = has_data & (np.diff(raster, axis=1, prepend=-1) != 0)
    is_run_end = has_data & (np.diff(raster, axis=1, append=-1) != 0)
    (row, first_col), last_col = np.nonzero(is_run_start), np.nonzero(is_run_end)[1]
    run_ids = np.cumsum(is_run_start).reshape(size, size) - 1

    matches_above = has_data[1:] & (raster[1:] == raster[:-1])
    is_overlap_start = matches_above & (is_run_start[1:] | is_run_start[:-1])
    roots = label_components(
        len(row), run_ids[1:][is_overlap_start], run_ids[:-1][is_overlap_start]
    )
    first_run, run_labels = np.unique(roots, return_inverse=True)
    labels = np.where(has_data, run_labels[run_ids], -1)
    ids = cell_key(first_col[first_run] + corner[0], row[first_run] + corner[1])
    codes = classes[raster[row[first_run], first_col[first_run]]]

    order = np.argsort(run_labels, kind="stable")
    starts, n_runs = ragged.groups(run_labels[order])
    cy = row[order] + corner[1]
    cx_first = first_col[order] + corner[0]
    cx_last = last_col[order] + corner[0]
    n_cells = np.add.reduceat(cx_last - cx_first + 1, starts)
    perimeter = 2 * (
        n_cells + n_runs - np.bincount(labels[1:][matches_above], minlength=len(ids))
    )
    bounds = (
        np.minimum.reduceat(cx_first, starts),
        cy[starts],
        np.maximum.reduceat(cx_last, starts),
        cy[starts + n_runs - 1],
    )
    runs = pa.StructArray.from_arrays(
        [cy, cx_first, cx_last], ["cy", "cx_first", "cx_last"]
    )
    adjacency = _block_boundary_keys(labels, corner, len(ids)), _find_neighbours(
        labels, ids, n_cells < small
    )
    return (
        ids,
        codes,
        n_cells,
        perimeter,
        *bounds,
        ragged.to_list_array(n_runs, runs),
        *adjacency,
    )


def _block_boundary_keys(
    labels: np.ndarray, corner: tuple[int, int], n_fragments: int
) -> pa.Array:
    """Return the join keys of each fragment's cell edges on the block boundary.

    An edge is keyed by the cell east or south of it, so adjacent blocks produce the same key.
    """
    size, (x, y) = len(labels), corner
    positions = np.arange(size)
    vertical = [2 * cell_key(x + offset, y + positions) for offset in (0, size)]
    horizontal = [2 * cell_key(x + positions, y + offset) + 1 for offset in (0, size)]
    edge_labels = np.concatenate((labels[:, 0], labels[:, -1], labels[0], labels[-1]))
    return _collect_lists(
        edge_labels[edge_labels >= 0],
        np.concatenate(vertical + horizontal)[edge_labels >= 0],
        n_fragments,
    )


def _find_neighbours(
    labels: np.ndarray, ids: np.ndarray, wanted: np.ndarray
) -> pa.Array:
    rows, columns = np.nonzero((labels >= 0) & wanted[labels])
    padded = np.pad(labels, 1, constant_values=-1)
    offsets = ((0, 1), (2, 1), (1, 0), (1, 2))
    src = np.tile(labels[rows, columns], len(offsets))
    dst = np.concatenate([padded[rows + dy, columns + dx] for dy, dx in offsets])
    src, dst = np.divmod(
        np.unique((src * len(ids) + dst)[(dst >= 0) & (dst != src)]), len(ids)
    )
    return _collect_lists(src, ids[dst], len(ids))


def _collect_lists(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.Array:
    return ragged.to_list_array(
        np.bincount(group_ids, minlength=n_groups), values[np.argsort(group_ids)]
    )
