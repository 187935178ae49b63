"""Jobs for a folder of shapefile shards: SRID checks and declaration, rasterization and merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, explode, expr, lit, when

from landloom import runtime
from landloom.functions import aggregates
from landloom.functions.masks import CELL_BOUNDS
from landloom.model import DEFAULT_SRID, Grid
from landloom.operators import layer, rasterize, records
from landloom.sources import folders, images, shapefiles, store
from landloom.sources.folders import FILE_SET, Folder
from landloom.sources.store import Store

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def declare_srid(
    spark: SparkSession,
    shard_folder: Folder,
    output_folder: str,
    srid: int = DEFAULT_SRID,
    field: str = "DLBM",
    well_known_text: str | None = None,
) -> Store:
    """Copy the readable shards to `output_folder`, each with a `.prj` file that declares `srid`.

    Coordinates are not reprojected. The copies form the result's `FILE_SET`. The `files` table
    reports whether each shard already had a `.prj`, its bounds, and the number of records outside
    the valid longitude/latitude range.
    """
    wkt = well_known_text or shapefiles.WELL_KNOWN_TEXT.get(srid)
    if not wkt:
        raise ValueError(f"pass the well-known text of SRID {srid}")
    extensions = ("cpg", "shx", "dbf", "shp")
    shards = shapefiles.find_shards(spark, shard_folder, contents=extensions)
    readable = runtime.checkpoint(
        shapefiles.audit(shards, field).filter("status = 'ok'")
    )

    # Write the .shp last, so a shard is only discoverable once its sidecar files exist.
    output_files = (
        readable.withColumn("prj", lit(wkt.encode()))
        .unpivot("path", ["prj", *extensions], "kind", "content")
        .filter("content IS NOT NULL")
        .selectExpr("left(path, length(path) - 3) || kind AS path", "content")
    )
    report = (
        readable.selectExpr(
            "path", f"{srid} AS srid", "has_prj AS had_prj", "n_records"
        )
        .join(
            records.compute_coordinate_ranges(shapefiles.read_records(readable, field)),
            "path",
            "left",
        )
        .fillna(0, "n_out_of_range")
    )
    fingerprint = runtime.fingerprint(readable.select("path", *extensions), wkt)
    with store.replace(spark, output_folder) as txn:
        folders.write_files(output_files, txn.new_folder(FILE_SET, fingerprint))
        txn.write(files=report)
    return txn


def merge_shards_matching_srid(
    spark: SparkSession,
    shard_folder: Folder,
    output_folder: str,
    srid: int = DEFAULT_SRID,
    field: str = "DLBM",
) -> Store:
    """Merge only the readable shards whose `.prj` matches `srid` or is missing.

    Writes their records as one `layer` tagged with the SRID, each readable shard's CRS metadata to
    `shards`, and rejection reasons to `refused`. Coordinates are not validated or reprojected.
    """
    shards = shapefiles.find_shards(spark, shard_folder, contents=("shp", "dbf", "prj"))
    crs_columns = ["fit", "crs_name", "semi_major", "inverse_flattening"]
    scanned = runtime.checkpoint(
        shapefiles.scan(
            shapefiles.with_crs_metadata(shards, srid), field, ["path", *crs_columns]
        )
    ).withColumn("srid", expr(f"if(fit IN ('matching', 'undeclared'), {srid}, NULL)"))

    accepted = (
        shapefiles.select_records(scanned).filter("srid IS NOT NULL").drop(*crs_columns)
    )
    rejected = scanned.filter("status != 'ok' OR status = 'ok' AND srid IS NULL")
    return store.save(
        output_folder,
        layer=layer.with_label(accepted, "code"),
        shards=scanned.filter("status = 'ok'").select(
            "path", "n_records", *crs_columns, "srid"
        ),
        refused=rejected.selectExpr("path", "if(status = 'ok', fit, status) AS reason"),
    )


def scan_and_validate(
    shards: DataFrame, field: str, keep: Sequence[str] = ("path",)
) -> DataFrame:
    """Checkpoint a `shapefiles.scan` with `label` and repaired `rings` added (null if invalid)."""
    labelled = layer.with_label(shapefiles.scan(shards, field, keep), "code")
    return runtime.checkpoint(layer.with_rings(labelled).drop("geom"))


def burn_shards(validated: DataFrame, grid: Grid) -> DataFrame:
    """Return a checkpointed raster per shard `stem`. The last valid record wins on overlap."""
    features = layer.declare_srid(
        validated.dropna(subset=["label", "rings"]), grid.srid
    )
    features_with_stem = features.selectExpr(
        "*", "left(path, length(path) - 4) AS stem"
    )
    return runtime.checkpoint(
        rasterize.burn(features_with_stem, grid, per=["stem"], rank="record_no").drop(
            "record_no"
        )
    )


def convert_shards(
    spark: SparkSession,
    shard_folder: Folder,
    image_folder: str,
    field: str = "DLBM",
    grid: Grid = Grid(),
) -> Store:
    """Write each shard as a GeoTIFF with the same stem, using the grid's cell size and SRID.

    The images form the result's content-addressed `FILE_SET`. Each is written atomically and
    up-to-date images are skipped, so a restart completes the set. The output tables are `shards`
    (per-shard status), `files` and `skipped` (invalid records).
    """
    validated = scan_and_validate(shapefiles.find_shards(spark, shard_folder), field)
    rasters = burn_shards(validated, grid)
    fingerprint = runtime.fingerprint(rasters, grid, images.MAX_FILE_BYTES)
    with store.replace(spark, image_folder) as txn:
        image_files = images.write_images(
            rasters, txn.new_folder(FILE_SET, fingerprint), grid
        )
        txn.write(
            files=image_files,
            shards=_build_status_report(
                shapefiles.select_audit(validated), image_files
            ),
            skipped=records.get_rejected_records(shapefiles.select_records(validated)),
        )
    return txn


def merge_shards(
    spark: SparkSession,
    shard_folder: Folder,
    target: str = "target",
    output_folder: str | None = None,
    field: str = "DLBM",
) -> Store:
    """Concatenate all readable shards into the dataset `target`, by default in `shard_folder`.

    The dataset is a subfolder and any shapefile with the same name is skipped, so the output is
    never read back as input.
    """
    name, folder = _resolve_target(shard_folder, target, output_folder)
    return write_merged(
        shapefiles.find_shards(spark, shard_folder, name), folder, field
    )


def write_merged(shards: DataFrame, folder: str, field: str = "DLBM") -> Store:
    """Write `records`, with labels and unrepaired geometries, and the shard `audit` table."""
    scanned = runtime.checkpoint(shapefiles.scan(shards, field))
    labelled = layer.with_label(shapefiles.select_records(scanned), "code")
    return store.save(folder, records=labelled, audit=shapefiles.select_audit(scanned))


def merge_with_all_fields(
    spark: SparkSession,
    shard_folder: Folder,
    target: str = "target",
    output_folder: str | None = None,
) -> Store:
    """Like `merge_shards`, but merge the schemas of all shards, with no required attribute.

    `records` has path, record_no, geom and one column per field: a double if every shard with that
    field declares it numeric, otherwise a string. `fields` maps field names to column names, which
    differ only where a name is empty or ambiguous in Spark. `refused` lists the rejected shards.
    """
    name, folder = _resolve_target(shard_folder, target, output_folder)
    shards = shapefiles.find_shards(
        spark, shard_folder, name, contents=("shp", "dbf", "cpg")
    )
    scanned = runtime.checkpoint(shapefiles.scan(shards, field=None))
    field_types = (
        scanned.select(explode("fields")).groupBy("key").agg(every("value")).collect()
    )

    columns = {
        base_column: col(base_column) for base_column in ("path", "record_no", "geom")
    }
    fields = []
    for field, is_numeric in sorted(field_types):
        column_name = field or "_"
        value = col("attributes")[field]
        while column_name.lower() in map(str.lower, columns):
            column_name += "_"
        numeric_value = when(value.rlike(_DECIMAL_PATTERN), value.cast("double"))
        columns[column_name] = numeric_value if is_numeric else value
        fields.append((field, "number" if is_numeric else "text", column_name))
    return store.save(
        folder,
        records=shapefiles.select_records(scanned).select(
            [v.alias(k) for k, v in columns.items()]
        ),
        fields=spark.createDataFrame(
            fields, "field_name string, field_type string, column string"
        ),
        refused=scanned.filter("status != 'ok'").selectExpr("path", "status AS reason"),
    )


def drop_retried_records(
    spark: SparkSession, shard_folder: Folder, output_folder: str, field: str = "DLBM"
) -> Store:
    """Write a folder's valid records to `records`, dropping duplicates caused by task retries."""
    raw_records = shapefiles.read_records(
        shapefiles.find_shards(spark, shard_folder), field
    )
    return store.save(output_folder, records=records.deduplicate_records(raw_records))


def _build_status_report(audit: DataFrame, image_files: DataFrame) -> DataFrame:
    group_keys = expr("stem || '.shp' AS path"), expr("stem || '.tif' AS raster_name")
    totals = image_files.groupBy(*group_keys).agg(
        *aggregates.sum_columns("n_cells", "code_sum"),
        *aggregates.union_bounds(*CELL_BOUNDS),
    )
    status = """CASE WHEN reason IS NOT NULL THEN 'unreadable'
                     WHEN raster_name IS NULL THEN 'empty' ELSE 'written' END AS status"""
    return (
        audit.selectExpr("path", "nullif(status, 'ok') AS reason")
        .join(totals, "path", "left")
        .selectExpr("path", status, "* EXCEPT (path)")
    )


def _resolve_target(
    shard_folder: Folder, target: str, output_folder: str | None
) -> tuple[str, str]:
    """Return the merge target's stem and dataset folder."""
    if output_folder is None and isinstance(shard_folder, DataFrame):
        raise ValueError("a table of files needs an output folder")
    name = target.removesuffix(".shp")
    return name, f"{output_folder or shard_folder}/{name}"
