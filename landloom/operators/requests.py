"""Batch processing of map request logs. Rows with the same request_id are duplicates.

Many requests have identical parameters, such as the home view. Each distinct query is evaluated
once, and the results are joined back to the requests with a salted join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landloom import runtime
from landloom.functions import masks
from landloom.functions.geometry import BOX
from landloom.functions.grids import column_at, explode_range, row_at
from landloom.functions.literals import double
from landloom.functions.masks import PATCH
from landloom.model import Grid, TileScheme
from landloom.operators import extent_counts, squares, window_counts
from landloom.operators.joins import salted_join
from landloom.operators.tile_index import TILE

# Spark sorts NaN above infinity, so `< infinity` rules out both.
_IS_VALID_EXTENT = """double('-inf') < xmin AND xmin <= xmax AND xmax < double('inf')
            AND double('-inf') < ymin AND ymin <= ymax AND ymax < double('inf')"""
_UNBOUNDED_EXTENT = {
    "xmin": -math.inf,
    "ymin": -math.inf,
    "xmax": math.inf,
    "ymax": math.inf,
}


def compute_export_sizes(requests: DataFrame, bboxes: DataFrame) -> DataFrame:
    """Return each request's extent_kind and the n_features and n_vertices it selects.

    extent_kind is 'none' (no bounds, selects everything), 'proper' (valid) or 'bad' (invalid).
    """
    extent_kind = f"""CASE WHEN coalesce(xmin, ymin, xmax, ymax) IS NULL THEN 'none'
                    WHEN {_IS_VALID_EXTENT} THEN 'proper' ELSE 'bad' END AS extent_kind"""
    unique_requests = _deduplicate_requests(
        requests.selectExpr("request_id", extent_kind, *BOX)
    )
    valid_requests = unique_requests.filter("extent_kind != 'bad'").fillna(
        _UNBOUNDED_EXTENT
    )
    export_sizes = salted_join(
        valid_requests, extent_counts.count_intersecting(valid_requests, bboxes), BOX
    )
    invalid_requests = unique_requests.filter("extent_kind = 'bad'")
    return export_sizes.unionByName(invalid_requests, allowMissingColumns=True).drop(
        *BOX
    )


def summarize_views(requests: DataFrame, raster: DataFrame, grid: Grid) -> DataFrame:
    """Summarize the raster within each request's extent, skipping invalid extents."""
    views = _deduplicate_requests(
        requests.filter(_IS_VALID_EXTENT).select("request_id", *BOX)
    )
    return window_counts.summarize_windows(views, raster, grid).drop(*BOX)


def resolve_tiles(
    requests: DataFrame, index: DataFrame, scheme: TileScheme
) -> DataFrame:
    """Return wanted_z and the tile to serve for each request with a valid extent and scale.

    Selects the tile at the extent's midpoint on the requested level, falling back to its leaf
    ancestor if the index is not that deep. z, tx and ty are null if the index has neither.
    """
    min_level = scheme.first_level
    max_level = scheme.last_level
    nearest_level = f"floor(log2({double(scheme.root_scale)} / map_scale) + 0.5D)"
    finest_x = column_at("(xmin + xmax) / 2", scheme.grid(max_level))
    finest_y = row_at("(ymin + ymax) / 2", scheme.grid(max_level))
    tile_requests = _deduplicate_requests(
        requests.filter(
            f"{_IS_VALID_EXTENT} AND map_scale > 0 AND map_scale < double('inf')"
        )
        .withColumn(
            "wanted_z",
            expr(f"int(least(greatest({nearest_level}, {min_level}), {max_level}))"),
        )
        .selectExpr(
            "request_id",
            "wanted_z",
            f"{finest_x} >> ({max_level} - wanted_z) AS wanted_x",
            f"{finest_y} >> ({max_level} - wanted_z) AS wanted_y",
        )
    )

    join_keys = ["wanted_z", "wanted_x", "wanted_y"]
    ancestors = (
        tile_requests.select(join_keys)
        .distinct()
        .withColumn("z", explode_range(min_level, "wanted_z"))
        .selectExpr(
            "*", "wanted_x >> (wanted_z - z) AS tx", "wanted_y >> (wanted_z - z) AS ty"
        )
    )
    resolved_tiles = salted_join(ancestors, index, TILE).filter(
        "z = wanted_z OR is_leaf"
    )
    return salted_join(tile_requests, resolved_tiles, join_keys, "left").select(
        "request_id", "wanted_z", *TILE
    )


def identify(
    requests: DataFrame, features: DataFrame, raster: DataFrame, grid: Grid
) -> DataFrame:
    """Return n_hits, the highest matching feature_id, its label and mosaic_code for each click."""
    clicks = _deduplicate_requests(
        requests.selectExpr("request_id", "click_x AS x", "click_y AS y").filter(
            "x >= -180 AND x < 180 AND y > -90 AND y <= 90"
        )
    )
    points = clicks.select("x", "y").distinct()
    point_results = squares.find_features_at_points(points, features).join(
        _lookup_class_codes(points, raster, grid), ["x", "y"], "full"
    )
    return salted_join(clicks, point_results, ["x", "y"], "left").selectExpr(
        "request_id", "nvl(n_hits, 0L) AS n_hits", "feature_id", "label", "mosaic_code"
    )


def _lookup_class_codes(points: DataFrame, raster: DataFrame, grid: Grid) -> DataFrame:
    cells = points.selectExpr(
        "*", f"{column_at('x', grid)} AS cx", f"{row_at('y', grid)} AS cy"
    )
    cell_masks = cells.withColumns(masks.cell_to_patch()).withColumnRenamed(
        "mask", "bit"
    )
    matches = salted_join(cell_masks, raster, PATCH).filter("mask & bit != 0")
    return matches.selectExpr("x", "y", "class_code AS mosaic_code")


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return runtime.checkpoint(requests.distinct())
