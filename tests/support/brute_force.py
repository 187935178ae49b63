"""Brute-force Python reference results for the queries that cannot be expressed in SQL.

Each public method of `Expected` is named after a query and yields its rows, omitting trailing
columns with implementation-defined values, such as file names.
"""

import json
import math
import re
import statistics
from collections import Counter, defaultdict
from functools import cached_property
from itertools import pairwise, product

import pyarrow.parquet as pq

from tests.support import codecs, shapes
from tests.support.shapes import CELL_SIZE


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def get_adjacent_cells(cell: tuple) -> list[tuple]:
    return [
        (cell[0] + dx, cell[1] + dy) for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1))
    ]


def find_connected_regions(raster: dict) -> list[list]:
    return shapes.find_connected_components(
        raster,
        lambda cell: [
            c for c in get_adjacent_cells(cell) if raster.get(c) == raster[cell]
        ],
    )


def tile_set(features: list[tuple]) -> dict:
    """Build a quadtree tile index from (id, label, rings) features.

    Map each tile to its vertex weight and the (id, label, doubled area) of its visible features.
    """
    tiles = {}
    pending = [
        ((0, 0, 0), [(*feature, shapes.box(feature[2])) for feature in features])
    ]
    for (z, tx, ty), candidates in pending:
        overlapping = [
            f
            for f in candidates
            if all(t in r for t, r in zip((tx, ty), shapes.get_tile_ranges(f[3], z)))
        ]
        weight = sum(shapes.vertex_count(f[2]) for f in overlapping)
        areas = [
            (
                *f[:2],
                abs(sum(map(shapes.double_area, shapes.clip_to_tile(f[2], z, tx, ty)))),
            )
            for f in overlapping
        ]
        if weight:
            tiles[z, tx, ty] = weight, [clipped for clipped in areas if clipped[2]]
        if weight > 1000 and z < 19:
            pending += [
                ((z + 1, 2 * tx + dx, 2 * ty + dy), overlapping)
                for dx in (0, 1)
                for dy in (0, 1)
            ]
    return tiles


def parse_line(body: str | None) -> tuple:
    """Parse a JSON feature into (status, object id, label, rings)."""

    def get_field(value: object, name: str) -> object:
        return value.get(name) if isinstance(value, dict) else None

    try:
        feature = json.loads(body or "", parse_constant=int)
    except ValueError:
        feature = None
    if not isinstance(feature, dict):
        return "bad_json", None, None, None
    object_id, code = (
        get_field(feature.get("attributes"), name) for name in ("OBJECTID", "DLBM")
    )
    label = shapes.label(code) if isinstance(code, str) else None
    if type(code) in (int, float) and abs(code) < 1e9:
        label = int(code)
    rings = shapes.get_valid_rings(get_field(feature.get("geometry"), "rings"))
    status = "no_polygon" if rings is None else "no_label" if label is None else "ok"
    return (
        status,
        object_id if type(object_id) is int and -(2**63) <= object_id < 2**63 else None,
        label,
        rings,
    )


def summarize_features(features: list[tuple]) -> tuple:
    """Return the part count, vertex count and label sum of tuples ending in (label, rings)."""
    return (
        sum(len(f[-1]) for f in features),
        sum(shapes.vertex_count(f[-1]) for f in features),
        sum(f[-2] for f in features),
    )


class Tables:
    """Decoded input tables from one data folder."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def valid_rows(self) -> list[tuple]:
        """Valid parcels as (source_id, feature_id, label, rings), including duplicates."""
        parsed_rows = (
            (
                p["source_id"],
                p["feature_id"],
                shapes.label(p["dlbm"]),
                shapes.get_valid_rings((p["geom"] or {}).get("rings")),
            )
            for p in self.rows("parcels")
        )
        return [row for row in parsed_rows if None not in row]

    @cached_property
    def features(self) -> list[tuple]:
        """Valid parcels as (feature_id, label, rings), deduplicated by feature_id."""
        return list({row[1]: row[1:] for row in self.valid_rows}.values())

    @cached_property
    def tiles(self) -> dict:
        return tile_set(self.features)

    @cached_property
    def source_packages(self) -> dict:
        """Features and tile set, keyed by source id."""
        source_by_id = {row[1]: row[0] for row in self.valid_rows}
        by_source = group_by_key(
            (source_by_id[feature[0]], feature) for feature in self.features
        )
        return {
            source: (features, tile_set(features))
            for source, features in by_source.items()
        }

    @cached_property
    def mosaic(self) -> dict:
        cells = sorted(self.rows("raster_cells"), key=lambda cell: cell["raster_id"])
        return {
            (c["cx"], c["cy"]): c["class_code"]
            for c in cells
            if c["class_code"] is not None
        }

    @cached_property
    def shard_files(self) -> dict:
        return {row["path"]: row["content"] for row in self.rows("shard_files")}

    @cached_property
    def shards(self) -> dict:
        """Each shard's (code, raw rings) records, or an error status if it is unreadable."""
        paths = [
            p
            for p in self.shard_files
            if p.endswith(".shp") and "/" not in p and p != "target.shp"
        ]
        return {path: self._open_shard(path[:-4]) for path in sorted(paths)}

    @cached_property
    def records(self) -> list[tuple]:
        """Records of all readable shards as (path, record_no, code, raw rings, label, rings)."""
        return [
            (
                path,
                record_no,
                code,
                raw_rings or [],
                shapes.label(code),
                shapes.get_valid_rings(raw_rings),
            )
            for path, records in self.shards.items()
            if isinstance(records, list)
            for record_no, (code, raw_rings) in enumerate(records, 1)
        ]

    @cached_property
    def shard_rasters(self) -> dict:
        rasters = defaultdict(dict)
        for path, *_, label, rings in self.records:
            if label is not None and rings:
                rasters[path].update(dict.fromkeys(shapes.covered_cells(rings), label))
        return rasters

    @cached_property
    def images(self) -> list[tuple]:
        """Top-level .tif files as (path, content, image or None), sorted by path."""
        files = sorted(
            (row["path"], row["content"]) for row in self.rows("raster_files")
        )
        return [
            (p, content, codecs.read_tiff(content))
            for p, content in files
            if p.endswith(".tif") and "/" not in p
        ]

    @cached_property
    def usable_images(self) -> list[tuple]:
        return [
            (path, image)
            for path, _, image in self.images
            if image and image["srid"] in (None, 4610)
        ]

    def _open_shard(self, stem: str) -> list | str:
        if f"{stem}.dbf" not in self.shard_files:
            return "no_dbf"
        shp = codecs.read_shp(self.shard_files[f"{stem}.shp"])
        dbf = codecs.read_dbf(self.shard_files[f"{stem}.dbf"])
        if shp is None or shp[0] != 5:
            return "not_polygon" if shp else "bad_shp"
        if dbf is None or "DLBM" not in dbf:
            return "bad_dbf" if dbf is None else "no_field"
        return (
            list(zip(dbf["DLBM"], shp[1]))
            if len(dbf["DLBM"]) == len(shp[1])
            else "count_mismatch"
        )


class Expected(Tables):
    def scan_features(self):
        for line_id, body in {
            row["line_id"]: row["body"] for row in self.rows("feature_lines")
        }.items():
            *attributes, rings = parse_line(body)
            yield line_id, *attributes, shapes.vertex_count(rings), *shapes.box(rings)

    def stream_feature_export(self):
        lines = {row["line_id"]: row for row in self.rows("feature_lines")}.values()
        for day, parsed in group_by_key(
            (row["received_at"].date(), parse_line(row["body"])) for row in lines
        ).items():
            valid = [feature for feature in parsed if feature[0] == "ok"]
            yield day, len(valid), len(parsed) - len(valid), *summarize_features(valid)

    def export_layer_shards(self):
        valid = group_by_key((row[0], row) for row in self.valid_rows)
        for source, n_rows in Counter(
            row["source_id"] for row in self.rows("parcels")
        ).items():
            yield source, len(valid[source]), *summarize_features(
                valid[source]
            ), n_rows - len(valid[source])

    def simplify_for_levels(self):
        for (feature_id, _, rings), z in product(self.features, (10, 12, 14, 16)):
            simplified = [
                r
                for ring in rings
                if len(r := shapes.thinned(ring, 360 / 2**z / 512)) >= 4
            ]
            yield feature_id, z, len(simplified), shapes.vertex_count(
                simplified
            ), shapes.area(simplified)

    def dissolve_same_class(self):
        by_id = {feature[0]: feature for feature in self.features}
        edges = {
            feature_id: [
                (label, *sorted(e))
                for ring in rings
                for e in pairwise(ring)
                if e[0] != e[1]
            ]
            for feature_id, label, rings in self.features
        }
        ids_by_edge = group_by_key(
            (edge, feature_id) for feature_id in edges for edge in edges[feature_id]
        )
        for group in shapes.find_connected_components(
            edges,
            lambda f: [neighbor for edge in edges[f] for neighbor in ids_by_edge[edge]],
        ):
            n_boundary_edges = sum(
                len(ids_by_edge[edge]) == 1 for f in group for edge in edges[f]
            )
            yield (
                min(group),
                by_id[group[0]][1],
                len(group),
                sum(shapes.area(by_id[f][2]) for f in group),
                n_boundary_edges,
            )

    def audit_shard_folder(self):
        for path, records in self.shards.items():
            files_by_ext = {
                ext: self.shard_files.get(path[:-3] + ext)
                for ext in ("shp", "dbf", "shx")
            }
            outcome = (
                ("ok", len(records)) if isinstance(records, list) else (records, None)
            )
            yield (
                path,
                *outcome,
                files_by_ext["shx"] is not None,
                sum(len(file or b"") for file in files_by_ext.values()),
            )

    def read_shapefiles(self):
        for path, record_no, code, raw_rings, _, rings in self.records:
            yield (
                path,
                record_no,
                code or None,
                len(raw_rings),
                shapes.vertex_count(raw_rings),
                shapes.area(rings),
                *shapes.box(rings),
            )

    def define_crs(self):
        for path, records in self.shards.items():
            if isinstance(records, list):
                record_points = [
                    [p for ring in raw_rings or [] for p in ring]
                    for _, raw_rings in records
                ]
                n_out_of_bounds = sum(
                    not all(-180 <= x < 180 and -90 < y <= 90 for x, y in points)
                    for points in record_points
                )
                finite = [
                    [p for p in points if all(map(math.isfinite, p))]
                    for points in record_points
                ]
                yield (
                    path,
                    4610,
                    path[:-3] + "prj" in self.shard_files,
                    len(records),
                    n_out_of_bounds,
                    *shapes.box(finite),
                )

    def check_shard_crs(self):
        wkt_pattern = r'GEOGCS\["(.*?)",.*SPHEROID\[.*?,(.*?),(.*?)]],PRIMEM\[.*,(.*)],UNIT\[.*,(.*)]]'
        for path, records in self.shards.items():
            if isinstance(records, str):
                continue
            if (wkt := self.shard_files.get(path[:-3] + "prj")) is None:
                yield path, len(records), "undeclared", None, None, None, 4610
            elif match := re.fullmatch(wkt_pattern, wkt.decode()):
                crs_params = list(map(float, match.groups()[1:]))
                assert crs_params == [6378140, 298.257, 0, 0.0174532925199433]
                yield path, len(records), "matching", match[1], *crs_params[:2], 4610
            else:
                yield path, len(records), "malformed", None, None, None, None

    def merge_shard_attributes(self):
        merged, is_numeric = {}, defaultdict(lambda: True)
        for path, outcome in self.shards.items():
            if isinstance(outcome, list) or outcome == "no_field":
                dbf = self.shard_files[path[:-3] + "dbf"]
                merged[path] = codecs.read_shp(self.shard_files[path])[
                    1
                ], codecs.read_dbf(dbf)
                for name, field_type in zip(merged[path][1], dbf[43::32]):
                    is_numeric[name] &= field_type in b"NF"
        for (path, (geometries, fields)), name in product(merged.items(), is_numeric):
            for i, rings in enumerate(geometries):
                text = fields[name][i] or None if name in fields else None
                field_type = "number" if is_numeric[name] else "text"
                values = (
                    (None, text and float(text)) if is_numeric[name] else (text, None)
                )
                yield path, i + 1, name, field_type, shapes.vertex_count(
                    rings or []
                ), *values

    def merge_features(self):
        for row in self.rows("parcels"):
            n_vertices = shapes.vertex_count(
                shapes.get_valid_rings((row["geom"] or {}).get("rings"))
            )
            yield (
                "layer",
                row["feature_id"],
                None,
                None,
                shapes.label(row["dlbm"]),
                row["slope"],
                n_vertices,
            )
        for path, record_no, *_, label, rings in self.records:
            yield "shard", None, path, record_no, label, None, shapes.vertex_count(
                rings
            )

    def merge_shard_folder(self):
        for label, records in group_by_key(
            (record[4], record) for record in self.records
        ).items():
            rings = [ring for record in records for ring in record[3]]
            yield (
                label,
                len(records),
                len({record[0] for record in records}),
                len(rings),
                shapes.vertex_count(rings),
            )

    def drop_retried_records(self):
        valid = (record for record in self.records if None not in record[4:])
        for (label, _), occurrences in group_by_key(
            ((r[4], tuple(map(tuple, r[3]))), r[:2]) for r in valid
        ).items():
            yield *min(occurrences), label, len(occurrences), len(
                {path for path, _ in occurrences}
            )

    def convert_shards_to_rasters(self):
        for path, records in self.shards.items():
            if cells := self.shard_rasters.get(path):
                yield (
                    path,
                    "written",
                    path[:-3] + "tif",
                    len(cells),
                    sum(cells.values()),
                    *shapes.box([cells]),
                )
            else:
                yield path, "empty" if isinstance(records, list) else "unreadable", *[
                    None
                ] * 7

    def stream_shards_to_rasters(self):
        modified_at = {
            row["path"]: row["modified_at"] for row in self.rows("shard_files")
        }
        for path, cells in self.shard_rasters.items():
            for code, count in Counter(cells.values()).items():
                yield path, code, count, max(
                    modified_at[path], modified_at[path[:-3] + "dbf"]
                )

    def read_rasters(self):
        for path, _, image in self.images:
            for (col, row), code in image["pixels"].items() if image else ():
                (west, north), size = image["corner"], image["size"]
                yield (
                    path,
                    col,
                    row,
                    west + (col + 0.5) * size,
                    north - (row + 0.5) * size,
                    code,
                    image["srid"],
                )

    def cell_size_ranges(self):
        sizes = [
            (path, image["size"], 8 * image["size"], 1)
            for path, image in self.usable_images
        ]
        yield from sizes
        yield (
            "*",
            min((s[1] for s in sizes), default=None),
            max((s[2] for s in sizes), default=None),
            len(sizes),
        )

    def create_mosaic_dataset(self):
        last_path_by_content = {content: path for path, content, _ in self.images}
        for path, content, image in self.images:
            if image is None or image["srid"] not in (None, 4610):
                yield path, "other_srid" if image else "unreadable", *[None] * 8
            elif last_path_by_content[content] != path:
                yield path, "duplicate", *[None] * 8
            else:
                codes = list(image["pixels"].values())
                summary = (
                    f(codes) if codes else None
                    for f in (min, max, statistics.fmean, statistics.pstdev)
                )
                yield path, "added", image["size"], *image["shape"], len(
                    codes
                ), *summary

    def merge_raster_folder(self):
        merged = {}
        for _, image in self.usable_images:
            (west, north), size = image["corner"], image["size"]
            origin_cell = math.floor((west + 180) / CELL_SIZE), math.floor(
                (90 - north) / CELL_SIZE
            )
            cell_ranges = (
                range(start - 1, start + math.ceil(n * size / CELL_SIZE) + 2)
                for start, n in zip(origin_cell, image["shape"])
            )
            for cx, cy in product(*cell_ranges):
                x = -180 + (cx + 0.5) * CELL_SIZE
                y = 90 - (cy + 0.5) * CELL_SIZE
                pixel = math.floor((x - west) / size), math.floor((north - y) / size)
                if pixel in image["pixels"]:
                    merged[cx, cy] = image["pixels"][pixel]
        yield from Counter(merged.values()).items()

    def write_rasters(self):
        for (bx, by), cells in group_by_key(
            ((cx // 256, cy // 256), (cx, cy)) for cx, cy in self.mosaic
        ).items():
            checksum = sum(
                self.mosaic[cx, cy] * (1 + cx % 256 + 256 * (cy % 256))
                for cx, cy in cells
            )
            yield bx, by, -180 + 256 * bx * CELL_SIZE, 90 - 256 * by * CELL_SIZE, len(
                cells
            ), checksum

    def polygonize_mosaic(self):
        for region in find_connected_regions(self.mosaic):
            code = self.mosaic[region[0]]
            perimeter = sum(
                self.mosaic.get(neighbor) != code
                for cell in region
                for neighbor in get_adjacent_cells(cell)
            )
            yield (
                *min(region, key=lambda cell: cell[::-1]),
                code,
                len(region),
                perimeter,
                *shapes.box([region]),
            )

    def sieve_small_regions(self):
        regions = find_connected_regions(self.mosaic)
        region_sizes = {cell: len(region) for region in regions for cell in region}
        for region in (region for region in regions if len(region) < 8):
            merge_targets = [
                (-region_sizes[c], self.mosaic[c])
                for cell in region
                for c in get_adjacent_cells(cell)
                if region_sizes.get(c, 0) >= 8
            ]
            for cell in region if merge_targets else ():
                yield *cell, self.mosaic[cell], min(merge_targets)[1], len(
                    region
                ), -min(merge_targets)[0]

    def cut_tiles(self):
        for tile, (_, visible) in self.tiles.items():
            yield from ((*tile, *feature) for feature in visible)

    def write_tile_store(self):
        for tile, (_, visible) in self.tiles.items():
            if visible:
                yield *tile, len(visible), sum(label for _, label, _ in visible)

    def shards_to_tile_package(self):
        features = [
            (0, *record[4:]) for record in self.records if None not in record[4:]
        ]
        for tile, (weight, visible) in tile_set(features).items():
            yield *tile, weight, weight <= 1000 or tile[0] == 19, len(visible)

    def layer_to_tile_set(self):
        tiles = tile_set(
            [
                (0, label, shapes.orient_clockwise(rings))
                for *_, label, rings in self.valid_rows
            ]
        )
        for z, level_tiles in group_by_key(
            (tile[0], content) for tile, content in tiles.items()
        ).items():
            counts = [len(visible) for _, visible in level_tiles]
            yield (
                z,
                len(level_tiles),
                sum(weight <= 1000 or z == 19 for weight, _ in level_tiles),
                sum(map(bool, counts)),
                sum(counts),
            )

    def tile_packages_per_source(self):
        for source, (features, tiles) in self.source_packages.items():
            n_visible = sum(len(visible) for _, visible in tiles.values())
            yield source, len(features), len(tiles), max(tiles)[0], n_visible

    def merge_tile_packages(self):
        def is_split(tile, weight):
            return weight > 1000 and tile[0] < 19

        def iter_descendants(z, tx, ty):
            for dx, dy in (
                product((0, 1), repeat=2) if (z, tx, ty) in split_tiles else ()
            ):
                yield z + 1, 2 * tx + dx, 2 * ty + dy
                yield from iter_descendants(z + 1, 2 * tx + dx, 2 * ty + dy)

        def to_degrees(ring, z, tx, ty):
            return [
                (-180 + (tx + x / 4096) * 360 / 2**z, 90 - (ty + y / 4096) * 360 / 2**z)
                for x, y in ring
            ]

        packages = {
            source: tiles for source, (_, tiles) in self.source_packages.items()
        }
        split_tiles = {
            t for tiles in packages.values() for t in tiles if is_split(t, tiles[t][0])
        }
        rings_by_id = {feature_id: rings for feature_id, _, rings in self.features}
        features_by_tile = {
            tile: [] for tile in ((0, 0, 0), *iter_descendants(0, 0, 0))
        }
        for source, tiles in packages.items():
            for tile, (weight, visible) in tiles.items():
                for feature_id, label, _ in visible:
                    features_by_tile[tile].append((source, False, label))
                    clipped = shapes.clip_to_tile(rings_by_id[feature_id], *tile)
                    quantized = [
                        to_degrees(ring, *tile)
                        for ring in clipped
                        if shapes.double_area(ring)
                    ]
                    for descendant in (
                        () if is_split(tile, weight) else iter_descendants(*tile)
                    ):
                        if sum(
                            map(
                                shapes.double_area,
                                shapes.clip_to_tile(quantized, *descendant),
                            )
                        ):
                            features_by_tile[descendant].append((source, True, label))
        for tile, features in features_by_tile.items():
            sums = (sum(feature[i] for feature in features) for i in (1, 2))
            yield *tile, len(features), len({feature[0] for feature in features}), *sums
