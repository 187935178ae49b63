"""Assemble clipped, encoded features into vector tiles, and decode tiles back into features.

A tile contains one layer with its features sorted by id. A low-zoom tile of a large layer can be
too big for one task, so above roughly `PAGE_BYTES` it is stored as *pages*: consecutive byte
ranges, each built by a separate task. Concatenated in order, the pages are byte-identical to the
tile that a single task would have produced.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from landloom import batches, runtime
from landloom.formats import mvt
from landloom.functions import aggregates
from landloom.model import TileScheme
from landloom.operators import ordering
from landloom.operators.tile_index import TILE

PAGE_BYTES = 64 << 20

# Columns after the tile key. Every page of a multi-page tile lists all of the tile's `labels`.
PAGE_SCHEMA = "page int, n_features bigint, label_sum bigint, payload binary, labels array<bigint>"

_CUT_COLUMNS = ["feature_id", "label", "geometry"]
# Approximate encoded size of a feature in a tile.
_CUT_BYTES = "length(geometry) + 16"


def assemble_pages(
    features: DataFrame, scheme: TileScheme, page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Build pages from materialized clipped features (z, tx, ty, feature_id, label, geometry)."""
    tile_sizes = features.groupBy(*TILE).agg(expr(f"sum({_CUT_BYTES}) AS bytes"))
    oversized_tiles = runtime.checkpoint(tile_sizes.filter(f"bytes > {page_bytes}"))
    if not (n_oversized := oversized_tiles.count()):
        return build_single_page_tiles(features, TILE, scheme)
    oversized_tiles = runtime.with_join_hint(oversized_tiles, n_oversized)
    small, large = (
        features.join(oversized_tiles, list(TILE), how)
        for how in ("left_anti", "left_semi")
    )
    return build_single_page_tiles(small, TILE, scheme).union(
        build_multi_page_tiles(large, TILE, scheme, page_bytes)
    )


def build_single_page_tiles(
    features: DataFrame, keys: Sequence[str], scheme: TileScheme
) -> DataFrame:
    """Encode clipped features into tiles grouped by `keys`. Each tile must fit in one page."""
    encoded = batches.reduce_groups(
        features,
        partial(mvt.encode_tiles, resolution=scheme.resolution),
        keys,
        _CUT_COLUMNS,
        "n_features bigint, label_sum bigint, payload binary",
    )
    null_labels = "CAST(NULL AS array<bigint>) AS labels"
    return encoded.selectExpr(
        *keys, "0 AS page", "n_features", "label_sum", "payload", null_labels
    )


def build_multi_page_tiles(
    features: DataFrame, keys: Sequence[str], scheme: TileScheme, page_bytes: int
) -> DataFrame:
    """Encode materialized clipped features into as many pages as each tile needs.

    A tile's first page includes the layer header, and its last page includes the trailer.
    """
    keys = list(keys)
    with_offsets = ordering.with_exclusive_prefix_sum(
        features, "offset", expr(_CUT_BYTES), _CUT_COLUMNS, keys
    )
    paged = with_offsets.selectExpr(
        *keys, f"int(offset div {page_bytes}) AS page", *_CUT_COLUMNS
    )
    tiles = runtime.checkpoint(
        features.groupBy(keys).agg(
            expr("sort_array(collect_set(label)) AS labels"),
            expr(f"sequence(0, int(sum({_CUT_BYTES}) div {page_bytes})) AS pages"),
        )
    )
    # Replicate all of a tile's labels to each of its pages, as rows with a null geometry.
    page_labels = tiles.select(*keys, "labels", explode("pages").alias("page"))
    page_labels = page_labels.select(*keys, "page", explode("labels").alias("label"))
    bodies = batches.reduce_groups(
        paged.unionByName(page_labels, allowMissingColumns=True),
        mvt.encode_features,
        [*keys, "page"],
        _CUT_COLUMNS,
        "n_features bigint, label_sum bigint, body binary",
    )
    bodies = runtime.checkpoint(bodies.filter("n_features > 0")).join(
        runtime.with_join_hint(tiles.drop("pages")), keys
    )
    layer_framing = batches.flat_map_rows(
        bodies.groupBy(*keys, "labels").agg(
            expr("sum(length(body)) AS size"), expr("max(page) AS last_page")
        ),
        partial(mvt.frame_layers, resolution=scheme.resolution),
        ["labels", "size"],
        "head binary, tail binary",
    )
    payload = (
        "if(page = 0, head, X'') || body || if(page = last_page, tail, X'') AS payload"
    )
    framed = bodies.join(runtime.materialize_lookup(layer_framing), keys)
    return framed.selectExpr(
        *keys, "page", "n_features", "label_sum", payload, "labels"
    )


def concatenate_pages(pages: DataFrame) -> DataFrame:
    """Concatenate pages into one row per tile. Each payload is subject to protobuf's 2 GB limit."""
    concatenated = (
        pages.filter("labels IS NOT NULL")
        .groupBy(*TILE)
        .agg(
            *aggregates.sum_columns("n_features", "label_sum"),
            expr("listagg(payload) WITHIN GROUP (ORDER BY page) AS payload"),
        )
    )
    return (
        pages.filter("labels IS NULL").select(concatenated.columns).union(concatenated)
    )


def decode_pages(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode each page independently into its clipped features, keeping `passthrough_cols`."""
    return batches.flat_map_rows(
        pages,
        mvt.decode_features,
        ["page", "payload", "labels"],
        "feature_id bigint, label bigint, geometry binary",
        keep=[*passthrough_cols, *TILE],
    )
