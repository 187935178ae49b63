"""Queries that rasterize the polygon layer and measure the effects of rasterization."""

from pyspark.sql import DataFrame, SparkSession

from landloom.operators import estimates, overlay, patches, spans, squares
from landloom.operators.rasterize import burn
from landloom.plans import imagery, stored_raster
from landloom.queries.inputs import GRID, read_merged_raster, read_parcel_features
from landloom.runtime import get_unique_work_dir
from landloom.sources.tables import read_table


def layer_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raster cells covered by each land class in the layer."""
    return patches.class_counts(burn(read_parcel_features(spark, data_dir), GRID))


def rasterize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each covered cell with the highest covering feature ID and that feature's label."""
    return patches.unpack(burn(read_parcel_features(spark, data_dir), GRID))


def rasterize_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a run-length encoded raster for each source in the layer."""
    return spans.run_length_encode(
        burn(read_parcel_features(spark, data_dir), GRID, per=["source_id"]),
        "source_id",
    )


def class_cover_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact class cover fractions on an 8x coarser grid, so thin features still count."""
    return squares.compute_cover_fractions(
        read_parcel_features(spark, data_dir), GRID.coarser(3)
    )


def approx_class_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raster's class proportions and size."""
    return estimates.estimate_class_cover(read_parcel_features(spark, data_dir), GRID)


def layer_to_class_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full raster pipeline on the layer and return the merged image's class counts."""
    work_dir = get_unique_work_dir(spark, "class-image")
    parcels = read_table(spark, data_dir, "parcels")
    published = imagery.layer_to_image(
        parcels, f"{work_dir}/draft", f"{work_dir}/publish", "land"
    )
    return published.read("attribute_table")


def refresh_raster_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the layer's raster, apply the edits, and return the changed cells."""
    work_dir = get_unique_work_dir(spark, "raster")
    stored_raster.create_from_layer(read_table(spark, data_dir, "parcels"), work_dir)
    return patches.unpack(
        stored_raster.refresh(read_table(spark, data_dir, "parcel_edits"), work_dir)
    )


def class_area_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each class's polygon area with its raster cell count."""
    return overlay.compute_area_error(read_parcel_features(spark, data_dir), GRID)


def features_lost_in_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features missing from the raster, with the reason for each."""
    return overlay.find_lost_features(read_parcel_features(spark, data_dir), GRID)


def hole_fill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that change class when holes are exported as solid parts."""
    features = read_parcel_features(spark, data_dir)
    changes = patches.find_changes(
        burn(features, GRID), burn(features, GRID, solid=True)
    )
    return patches.build_change_matrix(changes).toDF(
        "open_code", "filled_code", "n_cells"
    )


def overlapping_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of features that cover the same cells."""
    return overlay.find_overlapping_features(
        read_parcel_features(spark, data_dir), GRID
    ).select("feature_a", "feature_b", "n_cells", "same_label", "same_source")


def parcel_majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's label with the majority class of its cells in the earlier mosaic."""
    return overlay.compute_majority_class(
        read_parcel_features(spark, data_dir), read_merged_raster(spark, data_dir), GRID
    )


def class_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells by class transition from the earlier mosaic to the current layer."""
    current_raster = burn(read_parcel_features(spark, data_dir), GRID)
    return patches.build_change_matrix(
        patches.compute_transitions(read_merged_raster(spark, data_dir), current_raster)
    )
