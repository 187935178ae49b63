"""Cell-level overlay of features and rasters, using equi-joins on the patch key.

The joins are hinted as sort-merge to prevent broadcasting: Spark estimates a patch table's size
from its source polygons, but a few small polygons can cover more patches than fit in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, struct, xxhash64

from landloom import runtime
from landloom.functions import aggregates, masks
from landloom.functions.grids import explode_range
from landloom.functions.masks import PATCH
from landloom.model import Grid
from landloom.operators import layer, patches, rasterize
from landloom.operators.joins import salted_join

# Target rows per lane (hash bucket within a patch), limiting each side of a task's self-join.
LANE_ROWS = 512


def compute_zonal_counts(
    zones: DataFrame, raster: DataFrame, grid: Grid, *keys: str
) -> DataFrame:
    """Count cells per zone and class. Each zone is a polygon with `rings`, identified by `keys`."""
    coverage = runtime.checkpoint(rasterize.compute_coverage(zones, grid, *keys))
    return patches.class_counts(
        _intersect_masks(coverage, patches.merge_by_class(raster)), *keys
    )


def build_district_attribute_table(
    districts: DataFrame, raster: DataFrame, grid: Grid
) -> DataFrame:
    """Build the raster attribute table for each district. Districts may overlap."""
    counts = compute_zonal_counts(
        layer.filter_valid_geometries(districts), raster, grid, "district_id"
    )
    district_names = districts.select("district_id", "district_name")
    share = expr("cell_count / sum(cell_count) OVER (PARTITION BY district_id)")
    table = counts.withColumn("share", share).join(district_names, "district_id")
    return table.select(
        "district_id", "class_code", "district_name", "cell_count", "share"
    )


def compute_majority_class(
    features: DataFrame, raster: DataFrame, grid: Grid
) -> DataFrame:
    """Return each feature's majority raster class and whether it matches the feature's label."""
    coverage = runtime.checkpoint(
        rasterize.compute_coverage(features, grid, "feature_id")
    )
    class_counts = patches.class_counts(
        _intersect_masks(coverage, patches.merge_by_class(raster)), "feature_id"
    )
    majority = class_counts.groupBy("feature_id").agg(
        expr("sum(cell_count) AS n_data"),
        aggregates.commonest("cell_count").alias("majority_code"),
        expr("max(cell_count) AS n_majority"),
    )
    return (
        _with_covered_count(features, coverage)
        .join(majority, "feature_id", "left")
        .fillna(0, ["n_data", "n_majority"])
        .selectExpr("*", "majority_code = label AS agrees")
    )


def find_lost_features(features: DataFrame, grid: Grid) -> DataFrame:
    """Find features assigned no raster cells: 'too_small' to cover one, or 'hidden' by higher IDs."""
    coverage = runtime.checkpoint(
        rasterize.compute_coverage(features, grid, "feature_id")
    )
    visible_coverage = patches.resolve_overlaps(
        coverage, "feature_id"
    ).withColumnRenamed("feature_id", "winner")
    visibility = (
        _intersect_masks(coverage, visible_coverage)
        .groupBy("feature_id")
        .agg(
            masks.cell_count().alias("n_covered"),
            expr("any(winner = feature_id) AS shows"),
            expr("max(winner) AS hidden_by"),
        )
    )
    return (
        layer.deduplicate_features(features.select("feature_id", "label"))
        .join(visibility, "feature_id", "left")
        .filter("shows IS NOT true")
        .selectExpr(
            "feature_id",
            "label",
            "nvl(n_covered, 0L) AS n_covered",
            "nvl2(hidden_by, 'hidden', 'too_small') AS reason",
            "hidden_by",
        )
    )


def compute_area_error(features: DataFrame, grid: Grid) -> DataFrame:
    """Compare each label's polygon area with its rasterized cell count."""
    areas = (
        layer.compute_feature_metrics(features, grid)
        .groupBy("label")
        .agg(expr("count(*) AS n_features"), expr("sum(area) AS vector_area"))
    )
    cell_counts = patches.class_counts(rasterize.burn(features, grid)).toDF(
        "label", "cell_count"
    )
    comparison = areas.join(cell_counts, "label", "left").fillna(0, "cell_count")
    return comparison.selectExpr("*", "try_divide(cell_count, vector_area) AS ratio")


def find_overlaps(
    patch_masks: DataFrame, key: str, lane_rows: int = LANE_ROWS
) -> DataFrame:
    """Return overlapping rows `a` and `b` (a.key < b.key) per patch, with their intersection mask.

    A patch has only 64 cells, so in a patch with many rows a constant fraction of all pairs
    overlaps, and the self-join cost stays proportional to the output size. Rows in skewed patches
    are hashed into buckets (lanes), and each bucket pair forms a separate join key.
    """
    patch_masks = runtime.checkpoint(patch_masks)
    skewed_patches = runtime.materialize_lookup(
        patch_masks.groupBy(*PATCH)
        .agg(expr(f"ceil(count(*) / {lane_rows}) AS lanes"))
        .filter("lanes > 1")
    )
    value_columns = [name for name in patch_masks.columns if name not in PATCH]
    with_lane_counts = patch_masks.join(skewed_patches, list(PATCH), "left").fillna(
        1, "lanes"
    )

    def build_join_side(alias: str, other_alias: str) -> DataFrame:
        return with_lane_counts.select(
            *PATCH,
            struct(*value_columns).alias(alias),
            pmod(xxhash64(key), "lanes").alias(f"lane_{alias}"),
            explode_range(0, "lanes - 1").alias(f"lane_{other_alias}"),
        )

    join_keys = [*PATCH, "lane_a", "lane_b"]
    left = runtime.repartition_for_compute(build_join_side("a", "b"), *join_keys)
    right = runtime.repartition_for_compute(build_join_side("b", "a"), *join_keys)
    overlaps = left.join(right.hint("merge"), join_keys).filter(
        f"a.{key} < b.{key} AND a.mask & b.mask != 0"
    )
    return overlaps.selectExpr("a", "b", "a.mask & b.mask AS mask")


def find_overlapping_features(features: DataFrame, grid: Grid) -> DataFrame:
    """Find feature pairs that share cells and flag whether their labels and sources match."""
    coverage = rasterize.compute_coverage(
        features, grid, "feature_id", "label", "source_id"
    )
    pair_columns = ["feature_a", "feature_b", "same_label", "same_source"]
    return (
        find_overlaps(coverage, "feature_id")
        .selectExpr(
            "a.feature_id",
            "b.feature_id",
            "a.label = b.label",
            "a.source_id = b.source_id",
            "mask",
        )
        .toDF(*pair_columns, "mask")
        .groupBy(*pair_columns)
        .agg(masks.cell_count().alias("n_cells"))
    )


def find_seam_conflicts(cells: DataFrame) -> DataFrame:
    """Count shared data cells and class mismatches for each pair of overlapping rasters."""
    return (
        find_overlaps(patches.pack(cells, "raster_id"), "raster_id")
        .groupBy(expr("a.raster_id AS raster_a"), expr("b.raster_id AS raster_b"))
        .agg(
            masks.cell_count().alias("n_shared"),
            masks.cell_count("if(a.class_code = b.class_code, 0L, mask)").alias(
                "n_different"
            ),
        )
    )


def _intersect_masks(coverage: DataFrame, raster: DataFrame) -> DataFrame:
    """Intersect each mask in the checkpointed `coverage` with its patch's raster rows (at most 64)."""
    joined = salted_join(coverage, raster.withColumnRenamed("mask", "under"), PATCH)
    return (
        joined.withColumn("mask", expr("mask & under"))
        .filter("mask != 0")
        .drop("under")
    )


def _with_covered_count(features: DataFrame, coverage: DataFrame) -> DataFrame:
    covered_counts = coverage.groupBy("feature_id").agg(
        masks.cell_count().alias("n_covered")
    )
    labels = layer.deduplicate_features(features.select("feature_id", "label"))
    return labels.join(covered_counts, "feature_id", "left").fillna(0, "n_covered")
