"""Convert degrees to grid cell indices. Patches, blocks and tiles are cells of coarser grids."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from landloom.functions.literals import double
from landloom.model import Grid


def column_at(x: str, grid: Grid) -> str:
    """Return SQL for the index of the grid column containing longitude `x`."""
    return f"floor((({x}) - {double(grid.west)}) / {double(grid.cell_size)})"


def row_at(y: str, grid: Grid) -> str:
    """Return SQL for the index of the grid row containing latitude `y`."""
    return f"floor(({double(grid.north)} - ({y})) / {double(grid.cell_size)})"


def bbox_columns(grid: Grid) -> str:
    """Return SQL for the array of grid column indices spanned by the bounding box."""
    return f"sequence({column_at('xmin', grid)}, {column_at('xmax', grid)})"


def bbox_rows(grid: Grid) -> str:
    """Return SQL for the array of grid row indices spanned by the bounding box."""
    return f"sequence({row_at('ymax', grid)}, {row_at('ymin', grid)})"


def explode_range(first: str | int, last: str | int, step: str | int = 1) -> Column:
    """Explode the inclusive range `first` to `last` into rows, emitting none if last < first."""
    return expr(
        f"explode(if({first} <= {last}, sequence({first}, {last}, {step}), NULL))"
    )
