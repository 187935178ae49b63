"""Schemas and readers for the input tables of a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.geometry import GEOMETRY

_FILES = "path string, modified_at timestamp_ntz, content binary"

SCHEMAS = {
    "parcels": f"""feature_id bigint, source_id bigint, dlbm string, geom {GEOMETRY},
        slope double, greenness double, wetness double, remark string""",
    "parcel_edits": f"""edit_id bigint, feature_id bigint, source_id bigint, op string,
        dlbm string, geom {GEOMETRY}, edited_at timestamp_ntz, received_at timestamp_ntz""",
    "feature_lines": "line_id bigint, received_at timestamp_ntz, body string",
    "shard_files": _FILES,
    "raster_files": _FILES,
    "raster_cells": "raster_id bigint, cx bigint, cy bigint, class_code bigint",
    "raster_loads": "raster_id bigint, path string, srid int, loaded_at timestamp_ntz",
    "package_files": "path string, size_bytes bigint, modified_at timestamp_ntz",
    "map_requests": """request_id bigint, requested_at timestamp_ntz,
        xmin double, ymin double, xmax double, ymax double,
        map_scale double, click_x double, click_y double""",
    "districts": f"district_id bigint, district_name string, geom {GEOMETRY}",
    "land_classes": "class_code bigint, class_name string, class_group string, colour string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 8 << 30
) -> DataFrame:
    """Stream a table, reading each file once, in micro-batches of about `batch_bytes`."""
    # The streaming source rejects a plain path to a single file; a glob matches a file or directory.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{folder}/{{{name}}}.parquet")
