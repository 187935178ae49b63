"""Streaming jobs for features and feature edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from landloom import runtime
from landloom.functions import aggregates
from landloom.functions.geometry import BOX
from landloom.model import DEFAULT_SRID, Grid, TileScheme
from landloom.operators import joins, layer, tile_index
from landloom.plans import stored_layer
from landloom.sources import feature_json, shapefiles, store
from landloom.sources.store import Transaction, TableWrite
from landloom.streaming import sink

STALE_LEVEL = 16


def export_features(
    lines: DataFrame,
    folder: str,
    field: str = "DLBM",
    srid: int = DEFAULT_SRID,
    interval: str | None = None,
) -> StreamingQuery:
    """Export JSON lines (line_id, received_at, body) to `shards/<day>/batch_<number>.shp`.

    The `files` table lists the shards, and `quarantine` holds the rejected lines with a reason.
    Lines can be redelivered at any time, so they are deduplicated by line_id without a watermark.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        parsed = runtime.checkpoint(
            feature_json.parse_features(batch_df, field).selectExpr(
                "line_id AS feature_id",
                "to_date(received_at) AS received_day",
                "label",
                "rings",
                "nullif(status, 'ok') AS reason",
                "if(status = 'ok', NULL, body) AS body",
            )
        )
        stem_expr = f"received_day || '/batch_{txn.notes['batch']}' AS stem"
        accepted = parsed.filter("reason IS NULL").selectExpr("*", stem_expr)
        written_shards = shapefiles.write_shards(
            runtime.checkpoint(shapefiles.encode_records(accepted)),
            f"{folder}/shards",
            field,
            srid,
        )
        files = written_shards.selectExpr(
            "date(substring_index(stem, '/', 1)) AS received_day", "* EXCEPT (stem)"
        )
        rejected = parsed.filter("reason IS NOT NULL").selectExpr(
            "feature_id AS line_id", "received_day", "reason", "body"
        )
        txn.write(files=TableWrite(files), quarantine=TableWrite(rejected))

    return sink.start_store_sink(
        lines.dropDuplicates(["line_id"]), folder, process_batch, interval
    )


def track_class_areas(
    initial_features: DataFrame,
    changes: DataFrame,
    folder: str,
    field: str = "dlbm",
    grid: Grid = Grid(),
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the `layer` and `class_totals` tables from a stream of edits.

    The layer is initialized from `initial_features` unless the folder already contains one. Each
    batch applies its delta to the totals. Areas are stored as decimals to avoid rounding drift.
    """
    with store.update(initial_features.sparkSession, folder) as init_txn:
        if "layer" not in init_txn:
            stored_layer.write_layer(init_txn, initial_features, field, grid)
            init_txn.write(
                class_totals=_sum_class_totals(
                    _compute_class_deltas(init_txn.read("layer"), +1)
                )
            )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        merge_result = stored_layer.merge_edits(txn, batch_df)
        deltas = _compute_class_deltas(merge_result.after, +1).union(
            _compute_class_deltas(merge_result.before, -1)
        )
        txn.write(
            class_totals=_sum_class_totals(txn.read("class_totals").union(deltas))
        )

    return sink.start_store_sink(changes, folder, process_batch, interval)


def track_stale_tiles(
    changes: DataFrame,
    folder: str,
    level: int = STALE_LEVEL,
    scheme: TileScheme = TileScheme(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `stale_tiles`, the tiles at one zoom level affected by edits, per edit_day.

    `marks` records which edit invalidated which tile, so replaying an edit is idempotent however
    late it arrives. Each batch writes only its new marks and the tiles it affects.
    """
    tile_key = ["edit_day", "tx", "ty"]
    cluster_exprs = ("edit_day", "tx >> 10", "ty >> 10")

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        edit_columns = ["edit_id", "feature_id", "edited_at", "is_late"]
        edits = batch_df.selectExpr(
            "*", "received_at > edited_at + INTERVAL 1 HOUR AS is_late"
        )
        bboxes = (
            layer.with_bbox(layer.filter_valid_geometries(edits))
            .select(*edit_columns, *BOX)
            .distinct()
        )
        edit_tiles = tile_index.assign_tiles(
            tile_index.with_tile_range(bboxes, scheme), scheme, level
        )
        batch_marks = runtime.checkpoint(
            edit_tiles.selectExpr(
                "to_date(edited_at) AS edit_day", "tx", "ty", *edit_columns
            )
        )

        affected_tiles = runtime.checkpoint(batch_marks.select(tile_key).distinct())
        existing_marks = joins.lookup_rows_by_location(
            txn.read_or_empty("marks", batch_marks), affected_tiles, "tx", "ty"
        )
        tile_stats = (
            existing_marks.union(batch_marks)
            .distinct()
            .groupBy(tile_key)
            .agg(
                expr("count(*) AS n_edits"),
                expr("count(DISTINCT feature_id) AS n_features"),
                expr("count_if(is_late) AS n_late"),
                expr("max(edited_at) AS last_edited_at"),
            )
        )
        txn.write(
            marks=TableWrite(
                batch_marks.exceptAll(existing_marks), together=cluster_exprs
            ),
            stale_tiles=TableWrite(tile_stats, affected_tiles, cluster_exprs),
        )

    return sink.start_store_sink(changes, folder, process_batch, interval)


def _compute_class_deltas(layer_df: DataFrame, sign: int) -> DataFrame:
    return stored_layer.filter_valid(layer_df).selectExpr(
        "label",
        f"{sign}L AS n_features",
        f"nvl2(last_edit_id, {sign}L, 0L) AS n_edited",
        f"CAST({sign} * area AS decimal(38, 14)) AS area",
    )


def _sum_class_totals(contributions: DataFrame) -> DataFrame:
    sum_exprs = aggregates.sum_columns("n_features", "n_edited", "area")
    return contributions.groupBy("label").agg(*sum_exprs).filter("n_features > 0")
