"""Queries on the folder of shapefiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landloom.functions import geometry
from landloom.operators import layer, records
from landloom.plans import shards
from landloom.queries.inputs import GRID
from landloom.runtime import checkpoint, get_unique_work_dir
from landloom.sources import shapefiles, store
from landloom.sources.tables import read_table


def audit_shard_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every shard for missing, truncated or mismatched files."""
    discovered_shards = shapefiles.find_shards(
        spark, read_table(spark, data_dir, "shard_files")
    )
    return shapefiles.audit(discovered_shards).select(
        "path", "status", "n_records", "has_shx", "total_bytes"
    )


def read_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shard records with size metrics and bounding boxes, and report unreadable shards."""
    files = read_table(spark, data_dir, "shard_files")
    scanned = checkpoint(shapefiles.scan(shapefiles.find_shards(spark, files)))
    store.save(
        get_unique_work_dir(spark, "report"),
        unreadable=scanned.filter("status != 'ok'").select("path", "status"),
    )
    metric_columns = {
        "n_rings": geometry.raw_ring_count(),
        "n_points": geometry.raw_point_count(),
        "area": geometry.area(GRID),
        **geometry.box(),
    }
    with_metrics = layer.with_rings(shapefiles.select_records(scanned)).withColumns(
        metric_columns
    )
    return with_metrics.select("path", "record_no", "code", *metric_columns)


def define_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a CRS to every shard and count the records that are invalid for it."""
    files = read_table(spark, data_dir, "shard_files")
    return shards.declare_srid(
        spark, files, get_unique_work_dir(spark, "declared")
    ).read("files")


def check_shard_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable shard's declared CRS, and its SRID if the shard is accepted."""
    files = read_table(spark, data_dir, "shard_files")
    output_store = shards.merge_shards_matching_srid(
        spark, files, get_unique_work_dir(spark, "admitted")
    )
    return output_store.read("shards").withColumnRenamed("fit", "status")


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the layer and the shard records, whose schemas differ, without dropping any rows."""
    discovered_shards = shapefiles.find_shards(
        spark, read_table(spark, data_dir, "shard_files")
    )
    merged = layer.merge_layers(
        layer.with_label(read_table(spark, data_dir, "parcels")).withColumn(
            "origin", lit("layer")
        ),
        layer.with_label(shapefiles.read_records(discovered_shards), "code").withColumn(
            "origin", lit("shard")
        ),
    )
    return layer.with_bbox(layer.with_rings(merged)).select(
        "origin", "feature_id", "path", "record_no", "label", "slope", "n_vertices"
    )


def merge_shard_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all shards into one dataset and aggregate it by label."""
    files = read_table(spark, data_dir, "shard_files")
    merged = shards.merge_shards(
        spark, files, output_folder=get_unique_work_dir(spark, "merged")
    )
    return records.summarize_by_label(merged.read("records"))


def merge_shard_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the shards with all their fields and unpivot to one row per record and field."""
    files = read_table(spark, data_dir, "shard_files")
    merged = shards.merge_with_all_fields(
        spark, files, output_folder=get_unique_work_dir(spark, "merged")
    )
    return records.unpivot_fields(
        merged.read("records"), merged.read("fields").collect()
    )


def drop_retried_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records after removing duplicates written by retried export tasks."""
    files = read_table(spark, data_dir, "shard_files")
    return (
        shards.drop_retried_records(spark, files, get_unique_work_dir(spark, "records"))
        .read("records")
        .drop("geom")
    )


def convert_shards_to_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each shard to a separate class raster and return a summary of each raster."""
    files = read_table(spark, data_dir, "shard_files")
    return (
        shards.convert_shards(spark, files, get_unique_work_dir(spark, "images"))
        .read("shards")
        .drop("reason")
    )
