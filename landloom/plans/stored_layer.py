"""Persist a layer as a table and merge edits into it incrementally.

The `layer` table is spatially clustered, and a merge writes only the rows of edited features.
Each row also has a precomputed label, bounding box, n_vertices and area, so aggregations, tile
indexing and extent queries never decode the geometry. These overwrite attributes of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landloom import runtime
from landloom.functions import geometry
from landloom.functions.literals import double
from landloom.model import Grid
from landloom.operators import edits, joins, layer
from landloom.sources import store
from landloom.sources.store import Transaction, TableWrite, Store

# Cluster features by quarter-degree grid cell.
_SPATIAL_KEYS = ("floor(xmin * 4)", "floor(ymin * 4)")


@dataclass(frozen=True)
class MergeResult:
    """The stored rows of the features targeted by a merge, before and after it."""

    before: DataFrame
    after: DataFrame


def create(
    source: DataFrame, folder: str, field: str = "dlbm", grid: Grid = Grid()
) -> Store:
    """Write a layer with one row per feature_id, overwriting the folder's contents."""
    with store.replace(source.sparkSession, folder) as txn:
        write_layer(txn, source, field, grid)
    return txn


def apply_edits(changes: DataFrame, folder: str) -> Store:
    """Merge edits into a stored layer. The merge is atomic and idempotent."""
    with store.update(changes.sparkSession, folder) as txn:
        merge_edits(txn, changes)
    return txn


def read_layer(layer_store: Store) -> DataFrame:
    """Return all non-deleted features, including invalid ones."""
    return layer_store.read("layer").filter("NOT is_deleted")


def filter_valid(df: DataFrame) -> DataFrame:
    """Filter stored rows to valid, non-deleted features."""
    return df.filter("NOT is_deleted AND label IS NOT NULL AND n_vertices IS NOT NULL")


def read_valid_near_cells(
    layer_store: Store, cells: DataFrame, grid: Grid
) -> DataFrame:
    """Return a superset of the valid features that intersect the given grid `cells` (column, row).

    The predicate uses the stored bounding boxes and is pushed down, so the scan skips other areas.
    """
    predicates = ["false"]
    for left, top, right, bottom in joins.compute_bounding_rectangles(cells):
        west, north = map(double, grid.corner(left - 0.01, top - 0.01))
        east, south = map(double, grid.corner(right + 1.01, bottom + 1.01))
        predicates.append(
            f"xmin <= {east} AND xmax >= {west} AND ymin <= {north} AND ymax >= {south}"
        )
    return filter_valid(layer_store.read("layer")).filter(expr(" OR ".join(predicates)))


def write_layer(txn: Transaction, source: DataFrame, field: str, grid: Grid) -> None:
    """Write the `layer` table within a transaction."""
    txn.notes.update(field=field, grid=vars(grid))
    txn.write(
        layer=TableWrite(
            _with_geometry_metrics(edits.with_edit_metadata(source), txn),
            together=_SPATIAL_KEYS,
        )
    )


def merge_edits(txn: Transaction, changes: DataFrame) -> MergeResult:
    """Merge edits into the `layer` table within a transaction."""
    latest_edits = runtime.checkpoint(
        _with_geometry_metrics(edits.get_latest_edits(changes), txn)
    )
    edited_ids = latest_edits.select("feature_id")
    before = runtime.checkpoint(joins.semi_join(txn.read("layer"), edited_ids))
    after = runtime.checkpoint(edits.apply_edits(before, latest_edits))
    txn.write(layer=TableWrite(after, replacing=edited_ids, together=_SPATIAL_KEYS))
    return MergeResult(before, after)


def _with_geometry_metrics(df: DataFrame, layer_store: Store) -> DataFrame:
    if "field" not in layer_store.notes:
        raise FileNotFoundError(f"{layer_store.folder} holds no layer")
    features = layer.with_bbox(
        layer.with_rings(layer.with_label(df, layer_store.notes["field"]))
    )
    return features.withColumn(
        "area", geometry.area(Grid(**layer_store.notes["grid"]))
    ).drop("rings")
