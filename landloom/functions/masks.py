"""Bitmask operations on raster patches.

A *patch* is a square of 8 by 8 cells, (px, py) = (cx >> 3, cy >> 3). A set of its cells is one
BIGINT `mask`, in which bit 8 * row + column represents a cell. A raster is a table of
(px, py, class_code, mask), so overlaying rasters is an equi-join and an AND, and counting cells is
`bit_count`. A *block* is a square of 256 by 256 cells, the unit of image files.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from landloom.functions.literals import bigint_literal

PATCH = ("px", "py")
BLOCK = ("block_x", "block_y")
CELL_BOUNDS = ("cx_min", "cy_min", "cx_max", "cy_max")

# Patches and blocks are cells of grids this many levels coarser than the base grid.
PATCH_LEVEL, BLOCK_LEVEL = 3, 8
BLOCK_CELLS = 2**BLOCK_LEVEL


def mask_literal(
    columns: Iterable[int] = range(8), rows: Iterable[int] = range(8)
) -> str:
    """Return a SQL bitmask literal selecting the patch cells in the given columns and rows."""
    row_mask = sum(1 << column for column in columns)
    return bigint_literal(sum(row_mask << 8 * row for row in rows))


def cell_to_patch() -> dict[str, Column]:
    """Return the patch coordinates and single-bit mask of cell (cx, cy) for `withColumns`."""
    return {
        "px": expr("bigint(cx) >> 3"),
        "py": expr("bigint(cy) >> 3"),
        "mask": expr("shiftleft(1L, int((cy & 7) * 8 + (cx & 7)))"),
    }


def patch_to_block() -> dict[str, Column]:
    """Return the block coordinates of patch (px, py) for `withColumns`."""
    return {"block_x": expr("px >> 5"), "block_y": expr("py >> 5")}


def cell_count(mask: str = "mask") -> Column:
    """Return an aggregate that counts the cells set in the masks, or 0 if there are none."""
    return expr(f"coalesce(sum(bit_count({mask})), 0L)")


def cell_bounds() -> list[Column]:
    """Return aggregates for the masks' inclusive cell bounds: cx_min, cy_min, cx_max, cy_max."""
    column_cases = [
        f"WHEN mask & {mask_literal(columns=[i])} != 0 THEN {i}" for i in range(8)
    ]
    row_cases = [
        f"WHEN mask & {mask_literal(rows=[i])} != 0 THEN {i}" for i in range(8)
    ]
    return [
        expr(f"min(px * 8 + CASE {' '.join(column_cases)} END) AS cx_min"),
        expr(f"min(py * 8 + CASE {' '.join(row_cases)} END) AS cy_min"),
        expr(f"max(px * 8 + CASE {' '.join(reversed(column_cases))} END) AS cx_max"),
        expr(f"max(py * 8 + CASE {' '.join(reversed(row_cases))} END) AS cy_max"),
    ]


def window_mask() -> Column:
    """Return the mask of cells in patch (px, py) that are within the `CELL_BOUNDS` columns."""
    suffix_masks = {
        "x": ", ".join(mask_literal(columns=range(start, 8)) for start in range(9)),
        "y": ", ".join(mask_literal(rows=range(start, 8)) for start in range(9)),
    }

    def get_suffix_mask(axis: str, cell: str) -> str:
        return f"array({suffix_masks[axis]})[int(least(greatest({cell} - p{axis} * 8, 0), 8))]"

    axis_masks = (
        f"{get_suffix_mask(a, f'c{a}_min')} & ~{get_suffix_mask(a, f'c{a}_max + 1')}"
        for a in "xy"
    )
    return expr(" & ".join(axis_masks))


def lattice_mask(stride: int) -> Column:
    """Return the mask of cells in patch (px, py) whose cx and cy are both multiples of `stride`."""
    columns = (
        f"if((px * 8 + {i}) % {stride} = 0, {mask_literal(columns=[i])}, 0L)"
        for i in range(8)
    )
    rows = (
        f"if((py * 8 + {i}) % {stride} = 0, {mask_literal(rows=[i])}, 0L)"
        for i in range(8)
    )
    return expr(f"({' | '.join(columns)}) & ({' | '.join(rows)})")
