"""Queries that read, validate, edit, export and generalize the polygon layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from landloom.functions import geometry, labels
from landloom.functions.geometry import BOX
from landloom.operators import estimates, layer, learning, multipolygons, validation
from landloom.plans import derived, export, stored_layer
from landloom.queries.inputs import GRID, STUDY_AREA, read_parcel_features
from landloom.runtime import get_unique_work_dir
from landloom.sources import shapefiles
from landloom.sources.tables import read_table


def scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON lines into typed rows with bounding boxes and an error reason for invalid rows."""
    lines = read_table(spark, data_dir, "feature_lines")
    layer_store = export.ingest_features(lines, get_unique_work_dir(spark, "features"))
    return (
        layer_store.read("layer")
        .drop("geom")
        .union(layer_store.read("quarantine").drop("body"))
    )


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select `dlbm` and `slope` along with the raw ring and point counts of each geometry."""
    selected = layer.select_fields(
        read_table(spark, data_dir, "parcels"), "dlbm", "slope"
    )
    count_cols = {
        "n_rings": geometry.raw_ring_count(),
        "n_points": geometry.raw_point_count(),
    }
    return selected.withColumns(count_cols).drop("geom")


def filter_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class code and bounding box of each row whose box intersects the study area."""
    filtered = layer.filter_extent(
        read_table(spark, data_dir, "parcels"), STUDY_AREA, "dlbm"
    )
    return filtered.select("feature_id", "source_id", "dlbm", *BOX)


def cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each feature's class code to an integer label, with an error reason on failure."""
    codes = (
        read_table(spark, data_dir, "parcels").select("feature_id", "dlbm").distinct()
    )
    error_reason = labels.label_error_reason(col("dlbm"), col("label"))
    return layer.with_label(codes).withColumn("problem", error_reason)


def rings_to_solid_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each feature into parts, treating every ring as a separate polygon without holes."""
    solid_polygons = multipolygons.build_solid_polygons(
        read_table(spark, data_dir, "parcels")
    )
    parts = solid_polygons.selectExpr(
        "feature_id", "posexplode(polygons) AS (part_no, rings)"
    )
    return _with_size(parts).withColumns(geometry.box()).drop("rings")


def rings_to_multipolygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's rings with their original position and the shell they belong to."""
    polygons = multipolygons.build_polygons_with_holes(
        read_table(spark, data_dir, "parcels")
    )
    return _with_size(multipolygons.each_ring(polygons)).drop("rings")


def validate_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors for each feature."""
    parcels, legend = (
        read_table(spark, data_dir, name) for name in ("parcels", "land_classes")
    )
    return validation.find_problems(parcels, legend)


def export_layer_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full layer as one shapefile per source and return per-file totals."""
    parcels = read_table(spark, data_dir, "parcels")
    report = export.export_layer(parcels, get_unique_work_dir(spark, "shards"))
    return export.summarize_export(report, "source_id")


def export_extent_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the study area as shapefiles and read their records back."""
    folder = get_unique_work_dir(spark, "shards")
    export.export_layer(read_table(spark, data_dir, "parcels"), folder, STUDY_AREA)
    records = shapefiles.read_records(
        export.read_exported_shards(spark, folder), keep=["source_id"]
    )
    return layer.with_bbox(layer.get_valid_features(records, "code")).select(
        "source_id",
        "label",
        size("rings").alias("n_parts"),
        "n_vertices",
        geometry.solid_area(GRID).alias("solid_area"),
        *BOX,
    )


def apply_layer_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layer, merge the edit log into it and return the resulting features."""
    folder = get_unique_work_dir(spark, "layer")
    stored_layer.create(read_table(spark, data_dir, "parcels"), folder)
    layer_store = stored_layer.apply_edits(
        read_table(spark, data_dir, "parcel_edits"), folder
    )
    return stored_layer.read_layer(layer_store).select(
        "feature_id", "source_id", "dlbm", "n_vertices", "area", "slope", "last_edit_id"
    )


def reshard_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the layer into spatially clustered shards of 200 features."""
    folder = get_unique_work_dir(spark, "resharded")
    layer_store = derived.reshard_layer(read_parcel_features(spark, data_dir), folder)
    return layer_store.read("layer").select("feature_id", "quadkey", "shard_no")


def simplify_for_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each feature's rings for four coarse tile levels and summarize the results."""
    folder = get_unique_work_dir(spark, "simplified")
    layer_store = derived.simplify_layer(read_parcel_features(spark, data_dir), folder)
    return layer_store.read("levels").drop("label", "geom")


def generalize_shared_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the layer for four coarse tile levels, keeping shared borders coincident."""
    folder = get_unique_work_dir(spark, "generalized")
    layer_store = derived.simplify_layer(
        read_parcel_features(spark, data_dir), folder, keep_borders=True
    )
    return layer_store.read("levels").selectExpr(
        "* EXCEPT (geom)", "to_json(geom.rings) AS rings"
    )


def dissolve_same_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve adjacent features of the same class and return the resulting groups."""
    folder = get_unique_work_dir(spark, "dissolved")
    return derived.dissolve_layer(
        read_parcel_features(spark, data_dir), folder
    ).summary()


def split_layer_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip features to districts and return the true area of each piece and its source feature."""
    parcels, districts = (
        read_table(spark, data_dir, name) for name in ("parcels", "districts")
    )
    layer_store = derived.split_layer(
        parcels, districts, get_unique_work_dir(spark, "pieces")
    )
    return layer_store.read("pieces").drop("geom")


def approx_feature_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate area and vertex count percentiles per class to tune the cell size and tile limit."""
    return estimates.estimate_size_quantiles(
        read_parcel_features(spark, data_dir), GRID
    )


def predict_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for each unlabelled feature.

    Labelled features whose ID is a multiple of five are held out from training and also scored,
    so that prediction accuracy can be evaluated.
    """
    predictor_cols = ["slope", "greenness", "wetness"]
    parcels = layer.with_label(read_table(spark, data_dir, "parcels")).select(
        "feature_id", "label", *predictor_cols
    )
    role_expr = """CASE WHEN label IS NULL THEN 'unlabelled'
                   WHEN feature_id % 5 = 0 THEN 'holdout' END AS role"""
    features = layer.deduplicate_features(parcels).selectExpr(
        "feature_id", role_expr, "label", *predictor_cols
    )
    training_df = features.filter("role IS NULL")
    scoring_df = features.filter("role IS NOT NULL")
    return learning.predict_labels(training_df, scoring_df, predictor_cols).drop(
        *predictor_cols
    )


def _with_size(geometries: DataFrame) -> DataFrame:
    return geometries.withColumns(
        {"n_vertices": geometry.vertex_count(), "area": geometry.area(GRID)}
    )
