"""Ingest features from JSON lines into tables, and export layers as shapefile shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, when

from landloom import runtime
from landloom.functions import aggregates, geometry
from landloom.functions.geometry import BOX
from landloom.model import DEFAULT_SRID, Extent, ExtentLike
from landloom.operators import layer
from landloom.sources import feature_json, shapefiles, store
from landloom.sources.folders import FILE_SET
from landloom.sources.store import Store


def ingest_features(lines: DataFrame, folder: str, field: str = "DLBM") -> Store:
    """Deduplicate JSON lines (line_id, body) by line_id and parse them into two tables.

    `layer` holds the valid records with their geometry and bounding box. `quarantine` holds the
    invalid records with their raw text and any fields that could be parsed.
    """
    deduplicated = lines.select("line_id", "body").dropDuplicates(["line_id"])
    parsed = layer.with_bbox(feature_json.parse_features(deduplicated, field))
    parsed = runtime.checkpoint(
        parsed.withColumn("body", expr("if(status = 'ok', NULL, body)"))
    )

    common_cols = ["line_id", "status", "object_id", "label", "n_vertices", *BOX]
    features = parsed.filter("status = 'ok'").select(
        *common_cols, geometry.rings_to_geometry().alias("geom")
    )
    quarantine = parsed.filter("status != 'ok'").select(*common_cols, "body")
    return store.save(folder, layer=features, quarantine=quarantine)


def export_layer(
    source: DataFrame,
    folder: str,
    extent: ExtentLike = None,
    field: str = "dlbm",
    strict: bool = False,
    srid: int = DEFAULT_SRID,
) -> Store:
    """Write a layer's valid rows, optionally filtered by `extent`, to `source_<source_id>.shp`.

    Each record stores its label under the upper-cased `field` name and every ring as a filled part.
    If `strict`, a class code that is not a valid label raises before any shard is written.

    The shapefiles go to the result's content-addressed `FILE_SET`: retries and reruns complete the
    same set, while different input gets a new one. The `files` table has one row per shapefile. The
    `quarantine` table has rows with an invalid geometry and unlabelled rows within the extent.
    """
    extent = Extent.of(extent)
    selected = layer.select_fields(layer.require_srid(source, srid), field)
    features = layer.with_rings(
        layer.with_label(selected.withColumnRenamed(field, "code"), "code")
    )
    if extent:
        # Stored bbox columns enable file skipping. Invalid geometries have a null bbox.
        with_bboxes = (
            features
            if layer.has_bbox(features)
            else features.withColumns(geometry.box())
        )
        features = with_bboxes.filter(isnull("xmin") | geometry.bbox_intersects(extent))
    features = features.selectExpr(
        "*", f"{layer.REJECTION_REASON} AS reason", "'source_' || source_id AS stem"
    )

    # Checkpoint the encoded valid rows together with the rejected rows to repair geometry only once.
    rejected_struct = struct(
        "feature_id", "source_id", "code", "geom", "label", "reason"
    )
    validated = features.select(
        "stem",
        "feature_id",
        "label",
        when(isnull("reason"), col("rings")).alias("rings"),
        when(isnotnull("reason"), rejected_struct).alias("rejected"),
    )
    encoded = runtime.checkpoint(shapefiles.encode_records(validated))
    quarantine = encoded.filter("rejected IS NOT NULL").select("rejected.*")
    if strict and (
        invalid_row := quarantine.filter("label IS NULL").drop("geom").first()
    ):
        raise ValueError(
            f"feature {invalid_row.feature_id} has the class code {invalid_row.code!r}, not a label"
        )

    records = encoded.filter("rejected IS NULL").drop("rejected")
    fingerprint = runtime.fingerprint(
        records, field.upper(), srid, shapefiles.MAX_FILE_BYTES
    )
    with store.replace(source.sparkSession, folder) as txn:
        shard_folder = txn.new_folder(FILE_SET, fingerprint)
        manifest = shapefiles.write_shards(records, shard_folder, field.upper(), srid)
        source_id_expr = "bigint(substring_index(stem, '_', -1)) AS source_id"
        files = manifest.selectExpr(source_id_expr, "* EXCEPT (stem)")
        txn.write(files=files, quarantine=quarantine)
    return txn


def read_exported_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return source_id, path and locations for each shard of the latest completed export."""
    export_store = Store(spark, folder)
    manifest = export_store.read("files").select("source_id", "path")
    return shapefiles.with_shard_locations(manifest, export_store.path(FILE_SET))


def summarize_export(export_store: Store, key: str) -> DataFrame:
    """Aggregate an export's output metrics and rejected row counts by `key`."""
    metric_cols = ["n_records", "n_parts", "n_vertices", "label_sum"]
    rejected = export_store.read("quarantine").select(key, "reason")
    return (
        export_store.read("files")
        .unionByName(rejected, allowMissingColumns=True)
        .fillna(0, metric_cols)
        .groupBy(key)
        .agg(
            *aggregates.sum_columns(*metric_cols),
            expr("count(reason) AS n_rejected"),
            expr("min_by(path, volume) AS file_name"),
        )
    )
