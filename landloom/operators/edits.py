"""Apply a change log of inserts, updates and deletes to a layer.

An *editable* layer has one row per feature_id, with the last_edit_id and edited_at of its latest
edit. A deleted feature is kept as a tombstone row with is_deleted set, so a late-arriving older
edit cannot restore it. Applying edits is therefore idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, when

from landloom import runtime
from landloom.operators import layer


def with_edit_metadata(features: DataFrame) -> DataFrame:
    """Deduplicate a layer and add the edit metadata columns with their initial values."""
    return _deduplicate_features(features).selectExpr(
        "*",
        "bigint(NULL) AS last_edit_id",
        "CAST(NULL AS timestamp_ntz) AS edited_at",
        "false AS is_deleted",
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each feature by edited_at, breaking ties by highest edit_id.

    Spark also applies the rank limit before the shuffle, so heavily edited features are cheap.
    """
    rank = "row_number() OVER (PARTITION BY feature_id ORDER BY edited_at DESC, edit_id DESC)"
    return (
        edits.selectExpr("*", f"{rank} AS recency")
        .filter("recency = 1")
        .drop("recency")
    )


def apply_edits(current: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Upsert `latest_edits`, which holds at most one edit per feature, into an editable layer.

    An edit newer than its feature's row overwrites every column it shares with the layer, even
    with nulls. The layer's other attributes are preserved, and are null for new features.
    """
    changes = latest_edits.withColumns(
        {"last_edit_id": col("edit_id"), "is_deleted": expr("op <=> 'delete'")}
    )
    shared_cols = [
        name
        for name in current.columns
        if name in changes.columns and name != "feature_id"
    ]
    is_newer = expr("""edit IS NOT NULL AND (last_edit_id IS NULL
        OR (edit.edited_at, edit.last_edit_id) > (edited_at, last_edit_id))""")
    return (
        current.join(
            changes.select("feature_id", struct(*shared_cols).alias("edit")),
            "feature_id",
            "full",
        )
        .withColumns(
            {
                name: when(is_newer, col("edit")[name]).otherwise(col(name))
                for name in shared_cols
            }
        )
        .select(*current.columns)
    )


def _deduplicate_features(features: DataFrame) -> DataFrame:
    """Deduplicate by feature_id. If few ids have duplicates, only their rows are shuffled."""
    counts = features.groupBy(col("feature_id").alias("_repeated")).count()
    duplicate_ids = runtime.checkpoint(counts.filter("count > 1").drop("count"))
    if duplicate_ids.count() > runtime.MAX_BROADCAST_ROWS:
        return layer.deduplicate_features(features)
    unique_rows, duplicate_rows = (
        features.join(broadcast(duplicate_ids), expr("feature_id <=> _repeated"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(layer.deduplicate_features(duplicate_rows))
