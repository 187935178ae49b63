"""Value objects for job configuration: the raster grid, tiling scheme and extent."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

# Xian 1980 in geographic degrees, the default coordinate reference system for layers.
DEFAULT_SRID = 4610

# Tolerance, in degrees, for floating-point rounding in coordinates. It ensures that an edge through
# cell centres is resolved deterministically: west and north edges are inclusive.
ROUNDING_TOLERANCE = 1e-13

# Number of coarser levels in pyramids, overviews and image services.
TOP_LEVEL = 3


@dataclass(frozen=True)
class Grid:
    """A grid of square cells indexed east (`cx`) and south (`cy`) from origin (`west`, `north`)."""

    cell_size: float = 0.00017166
    srid: int = DEFAULT_SRID
    west: float = -180.0
    north: float = 90.0

    def __post_init__(self) -> None:
        if not 0 < self.cell_size < math.inf:
            raise ValueError(f"cell size must be positive, got {self.cell_size}")

    def corner(self, cx: int, cy: int) -> tuple[float, float]:
        """Return the coordinates of a cell's top-left corner."""
        return self.west + cx * self.cell_size, self.north - cy * self.cell_size

    def coarser(self, level: int) -> Grid:
        """Return this grid downsampled by a factor of 2^level along each axis."""
        return Grid(self.cell_size * 2**level, self.srid, self.west, self.north)


@dataclass(frozen=True)
class TileScheme:
    """A quadtree of square tiles with a single root tile, covering a range of map scales.

    `root_scale` is the scale denominator of level 0, and every level halves it. A tile is split
    while its features have more than `max_weight` vertices. Tile-local coordinates are integers
    from 0 to `resolution`.
    """

    min_scale: float = 295828763.795777
    max_scale: float = 564.248588
    root_scale: float = 295828763.795777
    west: float = -180.0
    north: float = 90.0
    root_span: float = 360.0
    srid: int = DEFAULT_SRID
    max_weight: int = 1000
    resolution: int = 4096

    def __post_init__(self) -> None:
        if not 0 <= self.first_level <= self.last_level <= 23:
            raise ValueError(
                "the scale range must run from coarse to fine within levels 0 to 23"
            )

    def level_of(self, scale: float) -> int:
        """Return the zoom level nearest to a map scale."""
        return math.floor(math.log2(self.root_scale / scale) + 0.5)

    @property
    def first_level(self) -> int:
        return self.level_of(self.min_scale)

    @property
    def last_level(self) -> int:
        return self.level_of(self.max_scale)

    def has_tiles_of(self, other: TileScheme) -> bool:
        """Return whether levels, tiles and tile coordinates match, ignoring the split threshold."""
        names = "first_level last_level west north root_span srid resolution".split()
        return all(getattr(self, name) == getattr(other, name) for name in names)

    def grid(self, level: int) -> Grid:
        """Return the grid whose cells are the tiles at `level`."""
        return Grid(self.root_span / 2**level, self.srid, self.west, self.north)


@dataclass(frozen=True)
class Extent:
    """A bounding box in degrees, with inclusive bounds."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def __post_init__(self) -> None:
        if not (self.xmin <= self.xmax and self.ymin <= self.ymax):
            raise ValueError(f"inverted extent: {self}")

    @classmethod
    def of(cls, value: ExtentLike) -> Extent | None:
        """Parse four numbers or "xmin,ymin,xmax,ymax". Return None for None or blank input."""
        if value is None or isinstance(value, Extent):
            return value
        bounds = (
            value.replace(",", " ").split() if isinstance(value, str) else list(value)
        )
        if not bounds:
            return None
        if len(bounds) != 4:
            raise ValueError(f"an extent has four numbers, got {value!r}")
        return cls(*map(float, bounds))


ExtentLike = Extent | Sequence[float] | str | None
