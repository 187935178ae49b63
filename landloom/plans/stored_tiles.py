"""Named tile sets that support full overwrites and incremental refreshes after edits.

The `tiles` and `index` tables are partitioned by level. The tiling scheme is committed with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from landloom import batches, runtime
from landloom.functions import aggregates
from landloom.functions.geometry import BOX
from landloom.model import Grid, TileScheme
from landloom.operators import joins, layer, tile_cutting, tile_index, tile_pages
from landloom.operators.tile_cutting import IndexedLayer
from landloom.operators.tile_index import TILE
from landloom.plans import stored_layer
from landloom.sources import store
from landloom.sources.store import Transaction, TableWrite, Store

_TILE = list(TILE)
_BUNDLE = ("z", "tx >> 8", "ty >> 8")


def write_tile_set(
    features: DataFrame, folder: str, name: str, scheme: TileScheme = TileScheme()
) -> Store:
    """Encode features as vector tiles and write them under `name`, overwriting any existing set."""
    with store.replace(features.sparkSession, f"{folder}/{name}") as txn:
        _write_tile_tables(txn, features, scheme)
    return txn


def read_tiles(tile_store: Store, level: int | None = None) -> DataFrame:
    """Read a tile set, one row per page. Passing `level` prunes the scan to that partition."""
    tiles = tile_store.read("tiles")
    return tiles if level is None else tiles.filter(col("z") == level)


def create_from_layer(
    source: DataFrame,
    folder: str,
    field: str = "dlbm",
    scheme: TileScheme = TileScheme(),
) -> Store:
    """Write a `layer` table and its tile set to a store that `refresh` can update."""
    with store.replace(source.sparkSession, folder) as txn:
        runtime.together(
            txn.spark,
            lambda: stored_layer.write_layer(
                txn, source, field, Grid(srid=scheme.srid)
            ),
            lambda: _write_tile_tables(
                txn, layer.get_valid_features(source, field), scheme
            ),
        )
    return txn


def refresh(edits: DataFrame, folder: str) -> DataFrame:
    """Merge edits into a stored layer and incrementally update the affected tiles.

    The index is updated from the edits' weight deltas. In a retained tile, only edited features are
    replaced; unedited features are read from the layer only when a leaf must be split. Returns the
    affected tiles with old_weight, new_weight and `action` ('add', 'remove' or 'rewrite').
    """
    with store.update(edits.sparkSession, folder) as txn:
        merge_result = stored_layer.merge_edits(txn, edits)
        scheme = TileScheme(**txn.notes["scheme"])
        old_index = txn.read("index")
        edited_ids = merge_result.after.select("feature_id")

        weight_changes = runtime.checkpoint(
            _compute_weight_changes(merge_result, old_index, scheme)
        )
        unedited = _find_features_in_split_leaves(txn, weight_changes, scheme).join(
            runtime.with_join_hint(edited_ids), "feature_id", "left_anti"
        )
        affected = runtime.checkpoint(
            stored_layer.filter_valid(merge_result.after)
            .withColumn("is_edited", lit(True))
            .unionByName(unedited.withColumn("is_edited", lit(False)))
        )
        ranges = _compute_tile_ranges(affected, scheme)
        actions = runtime.checkpoint(
            _compute_index_changes(weight_changes, old_index, ranges, scheme)
        )

        index_upserts = actions.filter("action != 'remove'").withColumnRenamed(
            "new_weight", "weight"
        )
        features = layer.filter_valid_geometries(affected).select(
            "feature_id", "label", "is_edited", "rings"
        )
        rewrite_keys = actions.filter("action = 'rewrite'").select(*TILE, "action")
        new_fragments = (
            tile_cutting.encoded_cuts(
                IndexedLayer(features, ranges, index_upserts, scheme)
            )
            .join(runtime.with_join_hint(rewrite_keys), _TILE, "left")
            .filter("is_edited OR action IS NULL")
        )
        stale_pages = tile_index.filter_by_tiles(txn.read("tiles"), rewrite_keys)
        with runtime.configured(txn.spark, batches.SMALL_BATCHES):
            unchanged_fragments = joins.materialize_anti_join(
                tile_pages.decode_pages(stale_pages), edited_ids
            )
        fragments = unchanged_fragments.union(
            runtime.checkpoint(new_fragments.select(unchanged_fragments.columns))
        )
        tiles = tile_pages.assemble_pages(fragments, scheme)
        changed_keys = actions.select(*TILE)
        txn.write(
            tiles=_partition_by_level(tiles, changed_keys, is_spread=True),
            index=_partition_by_level(
                index_upserts.select(old_index.columns), changed_keys
            ),
        )
    return actions.select(*TILE, "action", "old_weight", "new_weight")


def _write_tile_tables(
    txn: Transaction, features: DataFrame, scheme: TileScheme
) -> None:
    indexed = IndexedLayer.build(features, scheme)
    tiles = _partition_by_level(tile_cutting.encode_tiles(indexed), is_spread=True)
    txn.write(tiles=tiles, index=_partition_by_level(indexed.index))
    txn.notes["scheme"] = vars(scheme)


def _partition_by_level(
    rows: DataFrame, replacing: DataFrame | None = None, is_spread: bool = False
) -> TableWrite:
    return TableWrite(rows, replacing, together=_BUNDLE, by="z", is_spread=is_spread)


def _compute_tile_ranges(layer_df: DataFrame, scheme: TileScheme) -> DataFrame:
    bboxes = stored_layer.filter_valid(layer_df).select(
        "feature_id", "n_vertices", *BOX
    )
    return tile_index.with_tile_range(bboxes, scheme)


def _compute_weight_changes(
    merge_result: stored_layer.MergeResult, index: DataFrame, scheme: TileScheme
) -> DataFrame:
    """Compute the old and new weight of each affected root tile or child of a split tile.

    Each such tile is either already indexed or was empty, so the edits' weight deltas are enough.
    """
    signed_ranges = (
        _compute_tile_ranges(merge_result.before, scheme)
        .withColumn("sign", lit(-1))
        .union(
            _compute_tile_ranges(merge_result.after, scheme).withColumn("sign", lit(1))
        )
    )
    parents = tile_index.find_intersecting_tiles(
        signed_ranges, index, scheme, among=index.filter("NOT is_leaf")
    )
    roots = tile_index.explode_tiles(
        signed_ranges, scheme, scheme.first_level, scheme.first_level
    )
    deltas = runtime.checkpoint(
        roots.unionByName(tile_index.explode_intersecting_children(parents, scheme))
        .groupBy(*TILE)
        .agg(expr("sum(sign * n_vertices) AS weight"), expr("sum(sign) AS n_features"))
    )
    existing = index.join(runtime.with_join_hint(deltas), _TILE, "left_semi")
    return (
        existing.selectExpr(*deltas.columns, "weight AS old_weight")
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(*TILE)
        .agg(*aggregates.sum_columns("weight", "n_features", "old_weight"))
    )


def _find_features_in_split_leaves(
    tile_store: Store, weight_changes: DataFrame, scheme: TileScheme
) -> DataFrame:
    """Return the features that intersect a leaf tile whose weight now exceeds the limit."""
    max_weight = scheme.max_weight
    last_level = scheme.last_level
    leaves = weight_changes.filter(
        f"old_weight <= {max_weight} AND weight > {max_weight} AND z < {last_level}"
    )
    (level,) = leaves.selectExpr(f"nvl(min(z), {last_level})").first()
    cells = leaves.selectExpr(f"tx >> (z - {level})", f"ty >> (z - {level})")
    candidates = stored_layer.read_valid_near_cells(
        tile_store, cells, scheme.grid(level)
    )
    matches = tile_index.find_intersecting_tiles(
        _compute_tile_ranges(candidates, scheme),
        tile_store.read("index"),
        scheme,
        among=leaves,
    )
    return joins.semi_join(
        candidates, runtime.checkpoint(matches.select("feature_id").distinct())
    )


def _compute_index_changes(
    weight_changes: DataFrame, index: DataFrame, ranges: DataFrame, scheme: TileScheme
) -> DataFrame:
    """Return the changed index rows. `ranges` must cover every feature in the tiles to add."""
    max_weight = scheme.max_weight
    partial_index = tile_index.build_index(ranges, scheme)[0]
    existing_keys = index.join(
        runtime.with_join_hint(partial_index), _TILE, "left_semi"
    ).select(*TILE)
    added = partial_index.join(
        existing_keys.union(weight_changes.select(*TILE)).hint("merge"),
        _TILE,
        "left_anti",
    )

    collapsed = weight_changes.filter(
        f"old_weight > {max_weight} AND weight <= {max_weight}"
    )
    orphans = runtime.materialize_lookup(
        tile_index.explode_children(collapsed.select(*TILE))
    )
    removed = index.join(orphans, _TILE, "left_semi").selectExpr(
        *TILE, "weight AS old_weight"
    )
    action_expr = """CASE WHEN new_weight IS NULL THEN 'remove' WHEN old_weight IS NULL THEN 'add'
                     ELSE 'rewrite' END"""
    return (
        weight_changes.join(orphans, _TILE, "left_anti")
        .unionByName(added.drop("is_leaf"), allowMissingColumns=True)
        .unionByName(removed, allowMissingColumns=True)
        .withColumns(
            {
                "is_leaf": tile_index.is_leaf(scheme),
                "new_weight": expr("nullif(weight, 0)"),
            }
        )
        .filter("coalesce(old_weight, new_weight) IS NOT NULL")
        .withColumn("action", expr(action_expr))
        .drop("weight")
    )
