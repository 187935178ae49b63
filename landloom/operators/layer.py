"""Polygon layer preparation: labeling, geometry validation, extent filters, SRIDs and merging.

A *layer* has a `geom` column and arbitrary attributes. *Features* are its valid rows, with an
integer `label` and `rings`. Rows that share a `feature_id` are duplicates.
"""

from __future__ import annotations

from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, format_string, lit, raise_error
from pyspark.sql.types import NumericType

from landloom import runtime
from landloom.functions import geometry, labels
from landloom.functions.geometry import BOX
from landloom.model import DEFAULT_SRID, Extent, ExtentLike, Grid

# SQL expression over `rings` and `label` that gives a row's rejection reason, or null if valid.
REJECTION_REASON = (
    "CASE WHEN rings IS NULL THEN 'unsound' WHEN label IS NULL THEN 'no_label' END"
)


def select_fields(layer: DataFrame, *fields: str) -> DataFrame:
    """Select `fields` plus any ID, geometry, SRID and bounding box columns."""
    available = {name.lower() for name in layer.columns}
    if missing := [field for field in fields if field.lower() not in available]:
        raise ValueError(f"the layer has no field {missing}; it has {layer.columns}")
    remaining = available - {field.lower() for field in fields}
    base_cols = ("feature_id", "source_id", "geom", "srid", *BOX)
    return layer.select(*(name for name in base_cols if name in remaining), *fields)


def fingerprint(layer: DataFrame, field: str, *settings: object) -> str:
    """Fingerprint a job's inputs: the layer's base columns, its `field` and the job settings."""
    selected = select_fields(layer, field).withColumnRenamed(field, "code")
    # Hashing nested arrays ignores their boundaries, so include the ring lengths.
    ring_lengths = expr("transform(geom.rings, ring -> nvl(array_size(ring), -1))")
    return runtime.fingerprint(
        selected.withColumn("shape", ring_lengths), field, *settings
    )


def with_label(
    layer: DataFrame,
    field: str = "dlbm",
    unlabelled: Literal["keep", "drop", "fail"] = "keep",
) -> DataFrame:
    """Add an integer `label` parsed from a text or numeric field.

    `unlabelled` controls whether unparseable rows keep a null label, are dropped, or fail the job.
    """
    if unlabelled not in ("keep", "drop", "fail"):
        raise ValueError(
            f"unlabelled must be 'keep', 'drop' or 'fail', got {unlabelled!r}"
        )
    code = col(field)
    is_numeric = isinstance(layer.select(code).schema[0].dataType, NumericType)
    label = (
        labels.label_from_number(code) if is_numeric else labels.label_from_text(code)
    )
    if unlabelled == "fail":
        label = coalesce(
            label, raise_error(format_string("class code '%s' has no label", code))
        )
    labelled = layer.withColumn("label", label)
    return labelled if unlabelled == "keep" else labelled.filter("label IS NOT NULL")


def with_rings(layer: DataFrame, keep_stored: bool = False) -> DataFrame:
    """Add the repaired geometry as `rings`, or null if the geometry is invalid.

    If `keep_stored` is set, also include the raw rings as `stored`.
    """
    rings_df = layer.withColumn("stored", geometry.extract_raw_rings())
    rings_df = rings_df.withColumn("rings", geometry.clean_rings("stored"))
    # A single-element explode acts as an optimizer barrier. Without it, Catalyst would inline the
    # whole repair expression into every downstream filter on the rings or their bounding box.
    result = rings_df.withColumn("rings", expr("explode(array(rings))"))
    return result if keep_stored else result.drop("stored")


def filter_valid_geometries(layer: DataFrame) -> DataFrame:
    """Return the rows that have a valid geometry, with `rings` added."""
    return with_rings(layer).filter("rings IS NOT NULL")


def get_valid_features(layer: DataFrame, field: str = "dlbm") -> DataFrame:
    """Return rows with a valid `label` and `rings`, dropping the source code field and `geom`."""
    features = filter_valid_geometries(with_label(layer, field, "drop"))
    return features.drop(*{"geom", field} - {"label"})


def deduplicate_features(features: DataFrame) -> DataFrame:
    """Keep one row per feature_id. Each task deduplicates locally before the shuffle."""
    return features.dropDuplicates(["feature_id"])


def with_bbox(features: DataFrame) -> DataFrame:
    """Add the bounding box and `n_vertices`."""
    return features.withColumns(
        {**geometry.box(), "n_vertices": geometry.vertex_count()}
    )


def has_bbox(layer: DataFrame) -> bool:
    """Return whether the layer has bounding box columns."""
    return set(BOX) <= set(layer.columns)


def compute_feature_metrics(features: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Replace `rings` with the bounding box, n_vertices and area in cells, once per feature_id."""
    metrics = with_bbox(features).withColumn("area", geometry.area(grid))
    return deduplicate_features(metrics.drop("rings"))


def filter_extent(layer: DataFrame, extent: ExtentLike, *fields: str) -> DataFrame:
    """Select `fields` and the bounding box of rows whose box intersects `extent`, without clipping.

    If no extent is given, all rows are kept. If the layer stores bounding boxes, the predicate is
    pushed down to the scan for file skipping; otherwise they are computed from the geometry.
    """
    extent = Extent.of(extent)
    selected = select_fields(layer, *fields)
    if not has_bbox(selected):
        rings_df = filter_valid_geometries(selected) if extent else with_rings(selected)
        selected = rings_df.withColumns(geometry.box()).drop("rings")
    return selected.filter(geometry.bbox_intersects(extent)) if extent else selected


def declare_srid(layer: DataFrame, srid: int = DEFAULT_SRID) -> DataFrame:
    """Set the SRID, overwriting any existing value. Coordinates are not reprojected."""
    return layer.withColumn("srid", lit(srid))


def require_srid(layer: DataFrame, srid: int) -> DataFrame:
    """Fail the job if a row declares a different SRID."""
    if "srid" not in layer.columns:
        return layer
    error_expr = f"raise_error('expected SRID {srid} but found ' || srid)"
    return layer.filter(f"if(srid != {srid}, {error_expr}, true)")


def merge_layers(*layers: DataFrame, srid: int = DEFAULT_SRID) -> DataFrame:
    """Union layers that share an SRID by column name. Missing columns are filled with null."""
    validated = (declare_srid(require_srid(layer, srid), srid) for layer in layers)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), validated)
