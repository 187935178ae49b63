"""Partitioning of a layer into equally sized, spatially clustered shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from landloom import runtime
from landloom.functions import aggregates
from landloom.functions.geometry import BOX
from landloom.functions.grids import column_at, row_at
from landloom.model import TileScheme
from landloom.operators import layer, ordering

FEATURES_PER_SHARD = 200


def assign_shards(
    features: DataFrame,
    scheme: TileScheme,
    features_per_shard: int = FEATURES_PER_SHARD,
) -> DataFrame:
    """Return each feature_id with its bounding box, quadkey and shard_no.

    The quadkey identifies the finest-level tile at the centre of the bounding box, so sorting by it
    follows a Z-order curve. Features are assigned to shards in (quadkey, feature_id) order.
    """
    finest_grid = scheme.grid(scheme.last_level)
    tx = column_at("(xmin + xmax) / 2", finest_grid)
    ty = row_at("(ymin + ymax) / 2", finest_grid)
    # Interleave the bits: parsing binary digits as base 4 moves bit i to position 2i.
    morton_code = f"bigint(conv(bin({tx}), 4, 10)) + 2 * bigint(conv(bin({ty}), 4, 10))"
    quadkey = expr(f"lpad(conv({morton_code}, 10, 4), {scheme.last_level}, '0')")
    bboxes = layer.deduplicate_features(
        layer.with_bbox(features).select("feature_id", *BOX)
    )
    keyed = bboxes.withColumn("quadkey", quadkey)
    ranked = ordering.with_exclusive_prefix_sum(
        keyed, "shard_no", lit(1), ["quadkey", "feature_id"]
    )
    return runtime.checkpoint(
        ranked.withColumn("shard_no", expr(f"shard_no div {features_per_shard}"))
    )


def compute_shard_bboxes(assignments: DataFrame) -> DataFrame:
    """Return n_features and the bounding box of each shard."""
    return assignments.groupBy("shard_no").agg(
        expr("count(*) AS n_features"), *aggregates.union_bounds(*BOX)
    )
