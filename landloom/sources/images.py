"""Read and write class rasters as GeoTIFF, and render them as coloured PNG tiles."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, format_string, lit, struct, when

from landloom import batches, runtime
from landloom.formats import geotiff, png
from landloom.formats.errors import DecodeError
from landloom.functions import aggregates, masks
from landloom.functions.grids import explode_range
from landloom.functions.literals import double
from landloom.functions.masks import BLOCK, BLOCK_CELLS, CELL_BOUNDS
from landloom.kernels import pixels, ragged
from landloom.model import ROUNDING_TOLERANCE, Grid
from landloom.sources import files, folders

# Side length in pixels of the windows used to distribute a large image across tasks.
WINDOW_SIDE = 1024
# TIFF offsets are limited to 4 GB, and Spark can only read files of up to 2 GB.
MAX_FILE_BYTES = 2**31 - 2**20

# True if an image's extent overlaps the valid longitude/latitude range. An extent in metres won't.
IS_ON_GLOBE = """west < 180 AND west + n_cols * pixel_size > -180
             AND north > -90 AND north - n_rows * pixel_size < 90"""

_CELLS_AT_ONCE = 1 << 22
_DESCRIPTION = """problem string, pixel_size double, n_cols int, n_rows int, srid int,
    west double, north double"""
# A window starts at pixel (left, top). It holds n_rows by n_cols values of a NumPy dtype, plus a
# validity bitmap with one bit per value.
_WINDOW = ["left", "top", "n_cols", "dtype", "values", "has_data"]
_PATCHES = "px bigint, py bigint, class_code bigint, mask bigint"
_PAINTED = ["px", "py", "mask", "class_code"]


def find_images(spark: SparkSession, folder: folders.Folder) -> DataFrame:
    """Return the top-level `.tif` files of a folder, with their `content`."""
    is_image = "endswith(path, '.tif') AND NOT contains(path, '/')"
    if isinstance(folder, DataFrame):
        return folder.filter(is_image)
    folder = folders.resolve_folder(spark, folder)
    listing = folders.list_folder(spark, folder).filter(is_image)
    return folders.read_file_contents(listing, folder, {"content": "path"})


def read_metadata(images: DataFrame) -> DataFrame:
    """Replace `content` with pixel_size, n_cols, n_rows, srid and origin, or a decode `problem`."""

    def kernel(contents: pa.Array) -> Iterator[tuple]:
        yield np.arange(len(contents)), *map(
            list, zip(*(_open(item)[1] for item in contents))
        )

    return batches.flat_map_rows(images, kernel, ["content"], _DESCRIPTION)


def scan(images: DataFrame, grid: Grid | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode each image once and return its metadata (see `read_metadata`) and non-empty windows.

    A *window* is a rectangle of pixels at the image's native resolution. Given a target `grid`,
    windows get smaller as each pixel covers more grid cells.
    """
    schema = f"{_DESCRIPTION}, left int, top int, dtype string, `values` binary, has_data binary"
    kernel = partial(_scan, cell_size=grid.cell_size if grid else math.inf)
    rows = runtime.checkpoint(
        batches.flat_map_rows(images, kernel, ["content"], schema)
    )
    metadata = rows.filter("dtype IS NULL").drop(*set(_WINDOW) - {"n_cols"})
    return metadata, rows.filter("dtype IS NOT NULL")


def to_georeferenced_pixels(windows: DataFrame, *keep: str) -> DataFrame:
    """Return one row per pixel with data, including its centre coordinates in degrees."""
    schema = "pixel_col int, pixel_row int, x double, y double, class_code bigint"
    inputs = ["west", "north", "pixel_size", *_WINDOW]
    repartitioned = runtime.repartition_for_compute(windows, *keep, "left", "top")
    return batches.flat_map_rows(
        repartitioned, _to_georeferenced_pixels, inputs, schema, keep
    )


def to_native_patches(windows: DataFrame, *keep: str) -> DataFrame:
    """Convert windows to patches in each image's pixel coordinates, with a top-left origin."""
    repartitioned = runtime.repartition_for_compute(windows, *keep, "left", "top")
    return batches.flat_map_rows(
        repartitioned, _to_native_patches, _WINDOW, _PATCHES, keep
    )


def resample_to_grid_patches(windows: DataFrame, grid: Grid, *keep: str) -> DataFrame:
    """Resample windows to patches on `grid` using nearest-neighbour sampling.

    Each cell in the valid longitude/latitude range takes the pixel that contains its centre. A
    window that covers many cells is split into square tiles, which are resampled in parallel.
    """
    cell_size = double(grid.cell_size)
    side = WINDOW_SIDE + 8
    for axis, edge, origin, offset, extent, limit in (
        ("cx", "west", grid.west, "left", "n_cols", 180),
        ("cy", "-north", -grid.north, "top", "n_rows", 90),
    ):
        first, last = (
            f"(greatest(least({edge} + ({pixel}) * pixel_size, {limit}), -{limit})"
            f" - {double(origin)}) / {cell_size} - 0.5D"
            for pixel in (offset, f"{offset} + {extent}")
        )
        last = f"floor({last} + 0.001D)"
        windows = windows.withColumn(
            f"{axis}_min", explode_range(f"ceil({first} - 0.001D)", last, side)
        )
        windows = windows.withColumn(
            f"{axis}_max", expr(f"least({axis}_min + {side - 1}, {last})")
        )
    inputs = [*CELL_BOUNDS, "west", "north", "pixel_size", *_WINDOW]
    repartitioned = runtime.repartition_for_compute(windows, *keep, "cx_min", "cy_min")
    return batches.flat_map_rows(
        repartitioned,
        partial(_resample_to_grid_patches, grid=grid),
        inputs,
        _PATCHES,
        keep,
    )


def write_blocks(raster: DataFrame, folder: str, name: str, grid: Grid) -> DataFrame:
    """Write a raster as one full GeoTIFF per block, `<name>_<level>_<block_x>_<block_y>.tif`.

    If there is a `level` column, each row is written on its level's grid. Returns one row per file,
    with the origin, cell count and position-weighted checksum decoded from the written bytes.
    """
    with_level = (
        raster if "level" in raster.columns else raster.withColumn("level", lit(0))
    )
    manifest = batches.map_groups(
        with_level.withColumns(masks.patch_to_block()),
        partial(
            _write_block,
            folder=files.qualify_path(raster.sparkSession, folder),
            name=name,
            grid=grid,
        ),
        ["level", *BLOCK],
        _PAINTED,
        "west double, north double, n_cells bigint, checksum bigint, file_name string",
    )
    return runtime.checkpoint(manifest)


def write_images(rasters: DataFrame, folder: str, grid: Grid) -> DataFrame:
    """Write the materialized patches of each `stem` as `<stem>.tif`, cropped to the data extent.

    Rows are streamed into a sparse file in which empty rows take no space, so distant outliers are
    cheap. A raster is split into square sheets only if it exceeds the file size limit. The first
    sheet keeps the name, and the others, `<stem>.tif.<number>.tif`, sort right after it.

    Returns one row per file: stem, path, n_cells, code_sum and the cell bounds.
    """
    rasters = rasters.selectExpr("stem", "stem || '.tif' AS path", *_PAINTED)
    headers = runtime.checkpoint(_build_header_rows(rasters))
    if not (oversized := headers.filter(f"size_bytes > {MAX_FILE_BYTES}")).isEmpty():
        rasters = runtime.checkpoint(
            _split_into_sheets(rasters, oversized.select("stem"))
        )
        headers = _build_header_rows(rasters)
    manifest = batches.stream_groups(
        rasters.unionByName(headers, allowMissingColumns=True),
        partial(
            _write_image,
            folder=files.qualify_path(rasters.sparkSession, folder),
            grid=grid,
        ),
        ["stem", "path"],
        ["py"],
        ["head", *_PAINTED],
        ", ".join(f"{name} bigint" for name in ("n_cells", "code_sum", *CELL_BOUNDS)),
    )
    return runtime.checkpoint(manifest)


def write_png_tiles(rgb_patches: DataFrame, folder: str) -> DataFrame:
    """Write patches with a `level` and a packed `rgb` value as `<level>/<block_x>/<block_y>.png`.

    Returns one row per tile, with the opaque pixel count and channel sums decoded from its bytes.
    """
    manifest = batches.map_groups(
        rgb_patches.withColumns(masks.patch_to_block()),
        partial(
            _write_png_tile, folder=files.qualify_path(rgb_patches.sparkSession, folder)
        ),
        ["level", *BLOCK],
        ["px", "py", "mask", "rgb"],
        "n_opaque bigint, red_sum bigint, green_sum bigint, blue_sum bigint",
    )
    return runtime.checkpoint(manifest)


def _build_header_rows(rasters: DataFrame) -> DataFrame:
    """Build one row of writer metadata per file, which sorts before that file's patches."""
    row_flags = (
        f"int(bit_or(mask) & {masks.mask_literal(rows=[row])} != 0)" for row in range(8)
    )
    patch_row_stats = rasters.groupBy("stem", "path", "py").agg(
        *masks.cell_bounds(),
        expr(f"{' + '.join(row_flags)} AS n_filled"),
        expr("collect_set(class_code) AS codes"),
    )
    header = struct(
        *aggregates.union_bounds(*CELL_BOUNDS),
        *aggregates.sum_columns("n_filled"),
        expr("array_distinct(flatten(collect_set(codes))) AS codes"),
    )
    pixel_bytes = """CASE WHEN forall(head.codes, code -> code BETWEEN 0 AND 254) THEN 1
        WHEN forall(head.codes, code -> abs(double(code)) < 2e9) THEN 4 ELSE 8 END"""
    size_bytes = f"""(head.n_filled + 1) * (head.cx_max - head.cx_min + 1) * {pixel_bytes}
        + 8 * (head.cy_max - head.cy_min) + 512 AS size_bytes"""
    return (
        patch_row_stats.groupBy("stem", "path")
        .agg(header.alias("head"))
        .selectExpr("*", size_bytes)
    )


def _split_into_sheets(rasters: DataFrame, stems: DataFrame) -> DataFrame:
    side = max(math.isqrt(MAX_FILE_BYTES // 16) // 8, 1)
    sheet_id = expr(f"shiftleft(floor(py / {side}), 32) + floor(px / {side})")
    oversized = rasters.join(runtime.with_join_hint(stems), "stem", "left_semi")
    first_sheets = runtime.materialize_lookup(
        oversized.groupBy("stem").agg(F.min(sheet_id).alias("first_sheet"))
    )
    suffix = when(
        sheet_id > col("first_sheet"), format_string(".%d.tif", sheet_id)
    ).otherwise("")
    with_paths = rasters.join(first_sheets, "stem", "left").withColumn(
        "path", concat("path", suffix)
    )
    return with_paths.drop("first_sheet")


def _open(content: pa.Scalar) -> tuple[geotiff.Image | None, tuple]:
    try:
        image = geotiff.decode(content.as_py())
    except DecodeError as error:
        return None, (str(error), *[None] * 6)
    return image, _build_metadata_row(image, image.shape)


def _build_metadata_row(image: geotiff.Image, shape: tuple[int, int]) -> tuple:
    return None, image.pixel_size, *shape[::-1], image.srid, image.west, image.north


def _scan(contents: pa.Array, cell_size: float) -> Iterator[tuple]:
    metadata_rows = []
    for row, (image, metadata) in enumerate(map(_open, contents)):
        metadata_rows.append((row, *metadata, *[None] * 5))
        if image:
            side = int(
                np.clip(4 * WINDOW_SIDE * cell_size / image.pixel_size, 1, WINDOW_SIDE)
            )
            for left, top, values, has_data in _iter_windows(image, side):
                packed = (
                    values.dtype.str,
                    values.tobytes(),
                    np.packbits(has_data).tobytes(),
                )
                yield batches.single_row_batch(
                    row, *_build_metadata_row(image, values.shape), left, top, *packed
                )
    yield tuple(map(list, zip(*metadata_rows)))


def _iter_windows(image: geotiff.Image, side: int) -> Iterator[tuple]:
    """Yield the non-empty windows. A stored row shared by many image rows is checked only once."""
    width, (unique_rows, inverse) = image.shape[1], np.unique(
        image.row_at, return_inverse=True
    )
    chunks = np.array_split(unique_rows, len(unique_rows) * width // _CELLS_AT_ONCE + 1)
    row_has_data = np.concatenate(
        [image.has_data(image.rows[chunk]).any(axis=1) for chunk in chunks]
    )
    data_rows = np.flatnonzero(row_has_data[inverse])
    for start, size in zip(*ragged.groups(data_rows // side)):
        rows = image.row_at[data_rows[start] : data_rows[start + size - 1] + 1]
        for left in range(0, width, side):
            values = image.rows[rows, left : left + side]
            if (has_data := image.has_data(values)).any():
                yield left, data_rows[start], values, has_data


def _unpack_windows(*columns: pa.Array) -> Iterator[tuple]:
    """Yield (row index, other fields, offset, pixels, mask) for rows ending in window columns."""
    for row, fields in enumerate(zip(*columns)):
        *other_fields, left, top, width, dtype, content, bitmap = (
            field.as_py() for field in fields
        )
        values = np.frombuffer(content, dtype).reshape(-1, width)
        has_data = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=values.size)
        yield row, other_fields, (left, top), values, has_data.view(bool).reshape(
            -1, width
        )


def _to_georeferenced_pixels(*columns: pa.Array) -> Iterator[tuple]:
    for (
        row,
        (west, north, pixel_size),
        (left, top),
        values,
        has_data,
    ) in _unpack_windows(*columns):
        pixel_rows, pixel_cols = np.nonzero(has_data)
        x = west + (pixel_cols + left + 0.5) * pixel_size
        y = north - (pixel_rows + top + 0.5) * pixel_size
        codes = values[has_data].astype(np.int64)
        yield np.full(len(codes), row), pixel_cols + left, pixel_rows + top, x, y, codes


def _to_native_patches(*columns: pa.Array) -> Iterator[tuple]:
    for row, _, *window in _unpack_windows(*columns):
        patches = pixels.to_patches(*window)
        yield np.full(len(patches[0]), row), *patches


def _resample_to_grid_patches(*columns: pa.Array, grid: Grid) -> Iterator[tuple]:
    for (
        row,
        (*bounds, west, north, pixel_size),
        offset,
        values,
        has_data,
    ) in _unpack_windows(*columns):
        source_indices, in_bounds = [], []
        for axis, edge, origin in ((1, -north, -grid.north), (0, west, grid.west)):
            cell_indices = np.arange(bounds[axis], bounds[axis + 2] + 1)
            centres = origin + (cell_indices + 0.5) * grid.cell_size
            pixel_indices = (
                np.floor((centres - edge + ROUNDING_TOLERANCE) / pixel_size)
                - offset[axis]
            )
            source_indices.append(
                np.clip(pixel_indices, 0, values.shape[1 - axis] - 1).astype(np.int64)
            )
            in_bounds.append(source_indices[-1] == pixel_indices)
        indexer = np.ix_(*source_indices)
        patches = pixels.to_patches(
            bounds[:2], values[indexer], has_data[indexer] & np.outer(*in_bounds)
        )
        yield np.full(len(patches[0]), row), *patches


def _write_block(
    level: int,
    block_x: int,
    block_y: int,
    *patches: pa.Array,
    folder: str,
    name: str,
    grid: Grid,
) -> Iterator[tuple]:
    file_name = f"{name}_{level}_{block_x}_{block_y}.tif"
    grid = grid.coarser(level)
    origin = block_x * BLOCK_CELLS, block_y * BLOCK_CELLS
    dtype, nodata = geotiff.choose_pixel_type(patches[-1].to_numpy())
    canvas = pixels.burn_patches(
        np.full((BLOCK_CELLS, BLOCK_CELLS), nodata, dtype), origin, *patches
    )
    content = geotiff.encode(
        geotiff.Image(canvas, *grid.corner(*origin), grid.cell_size, nodata, grid.srid)
    )
    files.write_bytes(f"{folder}/{file_name}", content)

    image = geotiff.decode(content)
    codes = image.pixels.ravel()
    positions = np.flatnonzero(image.has_data(codes))
    checksum = (codes[positions].astype(np.int64) * (positions + 1)).sum()
    yield batches.single_row_batch(
        image.west, image.north, len(positions), checksum, file_name
    )


def _write_image(
    _stem: str, path: str, rows: Iterator[pa.RecordBatch], folder: str, grid: Grid
) -> Iterator[tuple]:
    first_batch = next(rows)
    left, top, right, bottom, n_data_rows, codes = (
        first_batch["head"][0].as_py().values()
    )
    (dtype, nodata), width = (
        geotiff.choose_pixel_type(np.array(codes)),
        right - left + 1,
    )
    totals = np.zeros(2, np.int64)

    def iter_row_chunks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        stream = itertools.chain([first_batch[1:]], rows)
        for px, py, mask, values in _rebatch_by_patch_row(
            stream, _CELLS_AT_ONCE // (8 * width) + 1
        ):
            unique_py, local_py = np.unique(py, return_inverse=True)
            canvas = np.full((8 * len(unique_py), width), nodata, dtype)
            has_data = (
                pixels.burn_patches(canvas, (left, 0), px, local_py, mask, values)
                != nodata
            )
            totals[:] += has_data.sum(), canvas[has_data].sum(dtype=np.int64)
            data_rows = np.flatnonzero(has_data.any(axis=1))
            yield 8 * unique_py[data_rows // 8] + data_rows % 8 - top, canvas[data_rows]

    nodata_row = np.full((1, width), nodata, dtype)
    image = geotiff.Image(
        nodata_row, *grid.corner(left, top), grid.cell_size, nodata, grid.srid
    )
    with files.writing(f"{folder}/{path}") as target:
        geotiff.write_sparse(
            target, image, bottom - top + 1, n_data_rows, iter_row_chunks()
        )
    yield batches.single_row_batch(*totals, left, top, right, bottom)


def _rebatch_by_patch_row(
    stream: Iterator[pa.RecordBatch], max_patch_rows: int
) -> Iterator[np.ndarray]:
    """Rebatch patches sorted by py so that no py value spans more than one batch."""
    pending = np.zeros((len(_PAINTED), 0), np.int64)
    for batch in filter(len, stream):
        pending = np.hstack((pending, [batch[name].to_numpy() for name in _PAINTED]))
        *complete, pending = np.hsplit(
            pending, ragged.groups(pending[1])[0][max_patch_rows::max_patch_rows]
        )
        yield from complete
    yield pending


def _write_png_tile(
    level: int, block_x: int, block_y: int, *patches: pa.Array, folder: str
) -> Iterator[tuple]:
    px, py, mask, rgb = patches
    opaque_rgba = rgb.to_numpy().astype(np.uint32) << 8 | 0xFF
    canvas = np.zeros((BLOCK_CELLS, BLOCK_CELLS), ">u4")
    pixels.burn_patches(
        canvas,
        (block_x * BLOCK_CELLS, block_y * BLOCK_CELLS),
        px,
        py,
        mask,
        opaque_rgba,
    )
    content = png.encode(canvas.view(np.uint8).reshape(BLOCK_CELLS, BLOCK_CELLS, 4))
    files.write_bytes(f"{folder}/{level}/{block_x}/{block_y}.png", content)

    red, green, blue, alpha = png.decode(content).reshape(-1, 4).T.astype(np.int64)
    yield batches.single_row_batch(
        np.count_nonzero(alpha), red.sum(), green.sum(), blue.sum()
    )
