"""Clip features to the tiles of their index and encode them as vector tiles."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from landloom import batches, runtime
from landloom.formats import mvt
from landloom.functions.grids import explode_range
from landloom.functions.literals import double
from landloom.kernels import tiling
from landloom.model import TileScheme
from landloom.operators import layer, tile_index, tile_pages
from landloom.operators.tile_index import RANGE_TILES, TILE
from landloom.operators.tile_pages import PAGE_BYTES

# Maximum encoded size of a vertex in a tile.
_VERTEX_BYTES = 4

# Number of salt buckets (`lanes`) per feature: about one for every 64x64 tiles it spans on the last
# level. The geometry is replicated to each bucket, so the count is capped at 4096.
_LANES = f"least(ceil({RANGE_TILES} / 4096), 4096)"


@dataclass(frozen=True)
class IndexedLayer:
    """Features with their materialized tile ranges and tile index, optionally grouped by `per`.

    An optional `shown_id` column overrides the feature id written to tiles and need not be unique.
    An optional `first_z` column sets the minimum zoom level at which a range is tiled. `passes`
    holds the last level of each pass that built the index, if known.
    """

    features: DataFrame
    ranges: DataFrame
    index: DataFrame
    scheme: TileScheme
    per: Sequence[str] = ()
    passes: Sequence[int] = ()

    @classmethod
    def build(
        cls,
        features: DataFrame,
        scheme: TileScheme,
        per: Sequence[str] = (),
        ranges: DataFrame | None = None,
    ) -> IndexedLayer:
        """Build the tile index for `features`. Pass `ranges` if they are already materialized."""
        features = layer.require_srid(features, scheme.srid)
        optional_cols = {"shown_id"} & set(features.columns)
        features = features.select(*per, "feature_id", *optional_cols, "label", "rings")
        if ranges is None:
            ranges = runtime.checkpoint(
                tile_index.compute_feature_bboxes(features, scheme)
            )
        index, passes = tile_index.build_index(ranges, scheme, per)
        return cls(features, ranges, index, scheme, per, passes)


def cut_tiles(indexed: IndexedLayer) -> DataFrame:
    """Return one row per index tile and visible feature, with label, double_area and `rings`.

    Rings are clipped to the tile, quantized to integer coordinates relative to its top-left corner
    and closed. A feature is dropped from a tile if its quantized rings have zero area.
    """
    return _clip_to_tiles(
        indexed, indexed.index, tiling.point_lists, "rings array<array<array<int>>>"
    )


def encoded_cuts(indexed: IndexedLayer, tiles: DataFrame | None = None) -> DataFrame:
    """Clip features like `cut_tiles`, but return MVT drawing commands in `geometry`.

    Pass `tiles` to process only a subset of the index rows.
    """
    tiles = indexed.index if tiles is None else tiles
    return _clip_to_tiles(indexed, tiles, mvt.encode_geometry, "geometry binary").drop(
        "double_area"
    )


def encode_tiles(indexed: IndexedLayer, page_bytes: int = PAGE_BYTES) -> DataFrame:
    """Encode each index tile with a visible feature as vector tile pages; see `tile_pages`.

    Index weights identify the tiles guaranteed to fit in one page, so clipped features are
    checkpointed only for the remaining tiles.
    """
    keys = [*indexed.per, *TILE]
    scheme = indexed.scheme
    may_overflow = col("weight") * _VERTEX_BYTES > page_bytes
    small_tiles = indexed.index.filter(~may_overflow)
    large_tiles = indexed.index.filter(may_overflow)
    pages = tile_pages.build_single_page_tiles(
        encoded_cuts(indexed, small_tiles), keys, scheme
    )
    if large_tiles.isEmpty():
        return pages
    clipped = runtime.checkpoint(encoded_cuts(indexed, large_tiles))
    return pages.union(
        tile_pages.build_multi_page_tiles(clipped, keys, scheme, page_bytes)
    )


def _clip_to_tiles(
    indexed: IndexedLayer, tiles: DataFrame, encode: Callable, column_ddl: str
) -> DataFrame:
    """Clip and encode features, matching on ranges to shuffle geometries once, not per tile."""
    scheme = indexed.scheme
    ranges = indexed.ranges.selectExpr("*", f"{_LANES} AS lanes")
    tile_lists = (
        tile_index.find_intersecting_tiles(
            ranges, indexed.index, scheme, indexed.per, tiles, indexed.passes
        )
        .filter(_may_be_visible(scheme))
        .filter("z >= first_z" if "first_z" in ranges.columns else "true")
        .groupBy(
            "feature_id", expr("pmod(xxhash64(z, tx >> 6, ty >> 6), lanes) AS lane")
        )
        .agg(
            expr(
                "collect_list(shiftleft(bigint(z), 48) | shiftleft(tx, 24) | ty) AS tiles"
            )
        )
    )
    salted_features = (
        tile_index.with_tile_range(layer.with_bbox(indexed.features), scheme)
        .withColumn("lane", explode_range(0, f"{_LANES} - 1"))
        .select(*indexed.features.columns, "lane")
        .dropDuplicates(["feature_id", "lane"])
    )
    clipped = batches.flat_map_rows(
        salted_features.join(tile_lists.hint("merge"), ["feature_id", "lane"]).drop(
            "lane"
        ),
        partial(tiling.cut_to_tiles, scheme=scheme, encode=encode),
        ["rings", "tiles"],
        f"z int, tx bigint, ty bigint, double_area bigint, {column_ddl}",
    )
    if "shown_id" in clipped.columns:
        return clipped.withColumn("feature_id", col("shown_id")).drop("shown_id")
    return clipped


def _may_be_visible(scheme: TileScheme) -> str:
    """Return a SQL predicate that is false on levels where a bbox must quantize to zero area."""
    scale = f"shiftleft({scheme.resolution}L, z) / {double(scheme.root_span)}"
    west = double(scheme.west)
    north = double(scheme.north)
    return " AND ".join(
        f"floor(({low}) * {scale} + 0.499D) < floor(({high}) * {scale} + 0.501D)"
        for low, high in (
            (f"xmin - {west}", f"xmax - {west}"),
            (f"{north} - ymax", f"{north} - ymin"),
        )
    )
