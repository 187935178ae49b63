"""Splitting of features along district boundaries.

Districts are first clipped to a grid. Each feature is then joined only to the district pieces in
its own grid squares, regardless of district size. Finding them shuffles no feature geometry.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from landloom import batches
from landloom.functions import geometry
from landloom.functions.geometry import BOX
from landloom.kernels import intersection
from landloom.model import Grid
from landloom.operators import squares

# Target number of features and district vertices per grid square.
ITEMS_PER_SQUARE = 16
# Measured in cells. Smaller areas are rounding artefacts from shapes that only touch.
MIN_AREA = 1e-7


def split_by_district(
    features: DataFrame, districts: DataFrame, grid: Grid
) -> DataFrame:
    """Intersect each feature with every district (district_id, rings) it overlaps.

    Returns district_id, feature_id, label, the piece_area and the feature's shape_area in cells,
    and the piece's `rings`. Areas where a geometry overlaps itself count once. `features` must have
    one row per feature_id, and should be materialized because it is read three times.
    """
    district_features = districts.selectExpr(
        "district_id AS feature_id", "0L AS label", "rings"
    )
    partition_grid = _build_partition_grid(features, district_features)
    district_pieces = (
        squares.clip_to_squares(district_features, partition_grid)
        .withColumns(geometry.box())
        .selectExpr(
            "feature_id AS district_id",
            "cx",
            "cy",
            "rings AS bit",
            *(f"{bound} AS bit_{bound}" for bound in BOX),
        )
    )
    bboxes_intersect = "xmin <= bit_xmax AND bit_xmin <= xmax AND ymin <= bit_ymax AND bit_ymin <= ymax"
    borders = (
        squares.find_candidate_squares(
            features.withColumns(geometry.box()), partition_grid
        )
        .select("feature_id", "cx", "cy", *BOX)
        .join(district_pieces.hint("merge"), ["cx", "cy"])
        .filter(bboxes_intersect)
        .groupBy("feature_id", "district_id")
        .agg(
            expr("flatten(sort_array(collect_list(struct(cx, cy, bit))).bit) AS border")
        )
    )
    pieces = batches.flat_map_rows(
        borders.join(features.hint("merge"), "feature_id"),
        intersection.intersect,
        ["rings", "border"],
        f"piece_area double, shape_area double, rings {geometry.RINGS}",
        keep=["district_id", "feature_id", "label"],
    )
    areas_in_cells = {
        name: col(name) / grid.cell_size**2 for name in ("piece_area", "shape_area")
    }
    return pieces.withColumns(areas_in_cells).filter(col("piece_area") > MIN_AREA)


def _build_partition_grid(features: DataFrame, districts: DataFrame) -> Grid:
    """Build a grid sized to the input density. A power-of-two cell size keeps boundaries exact."""
    ring_bbox_area = (
        "(array_max(r.xs) - array_min(r.xs)) * (array_max(r.ys) - array_min(r.ys))"
    )
    total_bbox_area = expr(
        f"aggregate(rings, 0D, (total, r) -> total + {ring_bbox_area}) AS ground"
    )
    item_stats = features.select(total_bbox_area, lit(1).alias("n")).union(
        districts.select(total_bbox_area, geometry.vertex_count())
    )
    (area_per_item,) = item_stats.selectExpr("sum(ground) / sum(n)").first()
    exponent = round(math.log2(ITEMS_PER_SQUARE * (area_per_item or 1)) / 2)
    return Grid(cell_size=2.0 ** max(exponent, -16), west=0.0, north=0.0)
