"""Polygon clipping to the squares of a regular grid, for exact areas and point lookups."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from landloom import batches, runtime
from landloom.functions import geometry
from landloom.functions.grids import column_at, row_at
from landloom.kernels import clipping
from landloom.model import Grid
from landloom.operators import layer

# A pane is 2^7 by 2^7 squares, the largest unit of work when clipping a feature.
PANE_LEVELS = 7

# Grid for point lookups. A power-of-two cell size and zero origin make cell assignment exact.
LOOKUP_GRID = Grid(cell_size=2.0**-8, west=0.0, north=0.0)


def clip_to_squares(features: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per feature_id and cell (cx, cy), with its label and clipped `rings`."""
    indexed = _with_panes(
        features.select("feature_id", "label", "rings"), grid.coarser(PANE_LEVELS)
    )
    indexed = layer.deduplicate_features(indexed)

    def explode_panes(condition: str) -> DataFrame:
        return (
            indexed.filter(condition).withColumn("pane", explode("panes")).drop("panes")
        )

    # Both branches reuse the deduplication shuffle; only large features are shuffled again.
    feature_panes = explode_panes("size(panes) <= 4").union(
        runtime.repartition_for_compute(explode_panes("size(panes) > 4"))
    )
    kernel = partial(
        clipping.cut_panes,
        corner=(grid.west, grid.north),
        side=grid.cell_size,
        levels=PANE_LEVELS,
    )
    return batches.flat_map_rows(
        feature_panes.selectExpr(
            "*", "pane >> 32 AS pane_x", "pane << 32 >> 32 AS pane_y"
        ),
        kernel,
        ["rings", "pane_x", "pane_y"],
        f"cx bigint, cy bigint, rings {geometry.RINGS}",
        keep=["feature_id", "label"],
    )


def find_candidate_squares(features: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per feature and cell (cx, cy) intersecting any of its rings' bounding boxes."""
    feature_cells = _with_panes(features, grid).withColumn("pane", explode("panes"))
    return feature_cells.selectExpr(
        *features.columns, "pane >> 32 AS cx", "pane << 32 >> 32 AS cy"
    )


def compute_cover_fractions(features: DataFrame, grid: Grid) -> DataFrame:
    """Compute the fraction of each cell covered by each label. Overlaps count once per polygon."""
    return (
        clip_to_squares(features, grid)
        .groupBy("cx", "cy", "label")
        .agg(F.sum(geometry.area(grid)).alias("fraction"))
        .filter("fraction > 0")
    )


def find_features_at_points(points: DataFrame, features: DataFrame) -> DataFrame:
    """Return n_hits, the highest feature_id and its label for each point (x, y) inside a feature.

    Points must be distinct. Each is tested only against the clipped pieces in its grid square,
    regardless of feature size. Both join inputs come directly from a shuffle, so adaptive query
    execution can split skewed partitions.
    """
    point_cells = points.selectExpr(
        "x",
        "y",
        f"{column_at('x', LOOKUP_GRID)} AS cx",
        f"{row_at('y', LOOKUP_GRID)} AS cy",
    )
    in_bbox = expr("x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax")
    return (
        clip_to_squares(features, LOOKUP_GRID)
        .withColumns(geometry.box())
        .join(point_cells.hint("merge"), ["cx", "cy"])
        .filter(in_bbox & geometry.contains_point("x", "y"))
        .groupBy("x", "y")
        .agg(
            expr("count(*) AS n_hits"),
            expr("max(feature_id) AS feature_id"),
            expr("max_by(label, feature_id) AS label"),
        )
    )


def _with_panes(features: DataFrame, pane_grid: Grid) -> DataFrame:
    """Add `panes`: the panes intersecting any ring's bounding box, encoded as column << 32 | row."""
    west = column_at("array_min(r.xs)", pane_grid)
    east = column_at("array_max(r.xs)", pane_grid)
    north = row_at("array_max(r.ys)", pane_grid)
    south = row_at("array_min(r.ys)", pane_grid)
    pane_ids = f"""transform(rings, r -> transform(sequence({west}, {east}), x ->
        transform(sequence({north}, {south}), y -> shiftleft(x, 32) | (y & {2**32 - 1}))))"""
    return features.withColumn(
        "panes", expr(f"array_distinct(flatten(flatten({pane_ids})))")
    )
