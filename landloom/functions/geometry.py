"""Polygon geometry as Spark expressions.

Input layers have a *geometry*: a flat list of rings of [x, y] points, which may be invalid.
Operators work on *rings*: closed rings of three or more distinct points, each stored as two
coordinate arrays, which cuts shuffle size by more than half. Exterior rings are clockwise.

The functions take column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from landloom.functions.literals import double
from landloom.model import Extent, Grid

GEOMETRY = "struct<rings: array<array<array<double>>>>"
RINGS = "array<struct<xs: array<double>, ys: array<double>>>"
BOX = ("xmin", "ymin", "xmax", "ymax")

# SQL predicates on a ring named `r`.
IS_CLOSED = "(r.xs[0] = element_at(r.xs, -1) AND r.ys[0] = element_at(r.ys, -1))"
# Fast path: the first three points are nearly always distinct. Otherwise compare points as strings,
# since array_distinct hashes strings but compares structs pairwise. Adding zero normalizes -0.0.
HAS_THREE_POINTS = """CASE
    WHEN size(r.xs) < 3 THEN false
    WHEN (r.xs[0] != r.xs[1] OR r.ys[0] != r.ys[1]) AND (r.xs[1] != r.xs[2] OR r.ys[1] != r.ys[2])
         AND (r.xs[0] != r.xs[2] OR r.ys[0] != r.ys[2]) THEN true
    ELSE size(array_distinct(zip_with(r.xs, r.ys, (x, y) -> concat(x + 0D, ' ', y + 0D)))) >= 3
    END"""
# Positive if counter-clockwise. Offsetting by the first point preserves precision for small rings.
SIGNED_AREA = """(aggregate(sequence(1, size(r.xs) - 2), 0D,
    (total, i) -> total + (r.xs[i] - r.xs[0]) * (r.ys[i + 1] - r.ys[i - 1])) / 2)"""


def extract_raw_rings(geometry: str = "geom") -> Column:
    """Extract all rings as coordinate arrays without repair. Missing coordinates become NaN."""
    return expr(f"""transform({geometry}.rings, ring -> struct(
        transform(ring, point -> coalesce(get(point, 0), double('NaN'))) AS xs,
        transform(ring, point -> coalesce(get(point, 1), double('NaN'))) AS ys))""")


def clean_rings(raw_rings: str) -> Column:
    """Drop degenerate rings and close the rest. Return null if the geometry is invalid.

    A geometry is valid if all its longitudes and latitudes are in range and at least one ring has
    three distinct points.
    """
    # NaN sorts above every number, and one null ring makes the flattened coordinates null.
    xs = f"flatten({raw_rings}.xs)"
    ys = f"flatten({raw_rings}.ys)"
    in_range = f"""array_min({xs}) >= -180 AND array_max({xs}) < 180
               AND array_min({ys}) > -90 AND array_max({ys}) <= 90"""
    return expr(f"""CASE
        WHEN ({in_range}) IS NOT true THEN NULL
        WHEN forall({raw_rings}, r -> if({HAS_THREE_POINTS}, {IS_CLOSED}, false)) THEN {raw_rings}
        WHEN exists({raw_rings}, r -> {HAS_THREE_POINTS})
        THEN transform(filter({raw_rings}, r -> {HAS_THREE_POINTS}), r -> if({IS_CLOSED}, r,
            struct(concat(r.xs, array(r.xs[0])) AS xs, concat(r.ys, array(r.ys[0])) AS ys)))
        END""")


def valid_ring_indices(raw_rings: str) -> Column:
    """Return the indices of the non-degenerate rings in `raw_rings`."""
    return expr(
        f"array_compact(transform({raw_rings}, (r, i) -> if({HAS_THREE_POINTS}, i, NULL)))"
    )


def rings_to_geometry(rings: str = "rings") -> Column:
    """Convert rings back to the geometry schema used by layers."""
    return expr(
        f"struct(transform({rings}, r -> zip_with(r.xs, r.ys, (x, y) -> array(x, y))) AS rings)"
    )


def raw_ring_count(geometry: str = "geom") -> Column:
    """Count the rings before cleaning, returning 0 for a null geometry."""
    return expr(f"coalesce(array_size({geometry}.rings), 0)")


def raw_point_count(geometry: str = "geom") -> Column:
    """Count the points before cleaning, returning 0 for a null geometry."""
    return expr(
        f"coalesce(aggregate({geometry}.rings, 0, (n, r) -> n + coalesce(array_size(r), 0)), 0)"
    )


def vertex_count(rings: str = "rings") -> Column:
    """Count the vertices, including closing and duplicate ones."""
    return expr(f"array_size(flatten({rings}.xs))")


def box(rings: str = "rings") -> dict[str, Column]:
    """Return the bounding box columns xmin, ymin, xmax and ymax for `withColumns`."""
    return {
        f"{axis}{bound}": expr(f"array_{bound}(flatten({rings}.{axis}s))")
        for bound in ("min", "max")
        for axis in "xy"
    }


def bbox_intersects(extent: Extent) -> Column:
    """Return whether the bounding box columns intersect `extent`, boundary included."""
    return expr(
        f"""xmin <= {double(extent.xmax)} AND xmax >= {double(extent.xmin)}
                  AND ymin <= {double(extent.ymax)} AND ymax >= {double(extent.ymin)}"""
    )


def area(grid: Grid, rings: str = "rings") -> Column:
    """Compute the planar area in grid cells, subtracting holes."""
    total = f"aggregate({rings}, 0D, (sum, r) -> sum + {SIGNED_AREA})"
    return expr(f"abs({total}) / {double(grid.cell_size**2)}")


def solid_area(grid: Grid, rings: str = "rings") -> Column:
    """Compute the planar area in grid cells, treating every ring as an exterior ring."""
    total = f"aggregate({rings}, 0D, (sum, r) -> sum + abs({SIGNED_AREA}))"
    return expr(f"{total} / {double(grid.cell_size**2)}")


def contains_point(x: str, y: str, rings: str = "rings") -> Column:
    """Test point-in-polygon by nonzero winding. Only west and north edges count as inside."""

    def crosses_west_ray(top: str, bottom: str) -> str:
        return f"""r.ys[{top}] >= {y} AND r.ys[{bottom}] < {y} AND r.xs[{top}] + ({y} - r.ys[{top}])
            * (r.xs[{bottom}] - r.xs[{top}]) / (r.ys[{bottom}] - r.ys[{top}]) <= {x}"""

    return expr(f"""aggregate({rings}, 0, (outer, r) ->
        aggregate(sequence(1, size(r.xs) - 1), outer, (winding, i) -> CASE
            WHEN {crosses_west_ray("i - 1", "i")} THEN winding + 1
            WHEN {crosses_west_ray("i", "i - 1")} THEN winding - 1
            ELSE winding END)) != 0""")
