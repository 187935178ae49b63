"""Read and write folders of polygon shapefiles.

A *shard* is a top-level `.shp` file in the folder, plus the sidecar files that share its stem. The
format limits each file to 2 GB, which bounds the amount of data a single task opens.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    struct,
)

from landloom import batches, runtime
from landloom.formats import shapefile
from landloom.formats.errors import DecodeError
from landloom.formats.wkt import GeographicCRS
from landloom.functions import aggregates, geometry
from landloom.functions.geometry import BOX
from landloom.kernels.ragged import Rings
from landloom.operators import ordering
from landloom.sources import files, folders

# Name of the merged output that desktop tools leave behind in the input folder.
STALE_TARGET = "target.shp"
ID_FIELD = "FEATURE_ID"
# The format's size limit, minus the overhead Spark needs to hold such a file in one row.
MAX_FILE_BYTES = 2**31 - 2**20
PORTION_RECORDS = 4096

_PORTION = pa.schema(
    {
        "record_no": pa.int32(),
        "code": pa.string(),
        "geom": pa.struct({"rings": pa.list_(pa.list_(pa.list_(pa.float64())))}),
        "stored_id": pa.string(),
        "attributes": pa.map_(pa.string(), pa.string()),
    }
)

# WKT definitions of the coordinate systems that can be specified by SRID alone.
WELL_KNOWN_TEXT = {
    4326: 'GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]],'
    'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433],AUTHORITY["EPSG","4326"]]',
    4490: 'GEOGCS["CGCS2000",DATUM["China_2000",SPHEROID["CGCS2000",6378137,298.257222101]],'
    'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433],AUTHORITY["EPSG","4490"]]',
    4610: 'GEOGCS["Xian 1980",DATUM["Xian_1980",SPHEROID["IAG 1975",6378140,298.257]],'
    'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433],AUTHORITY["EPSG","4610"]]',
}


def select_shard_files(listing: DataFrame, target: str = STALE_TARGET) -> DataFrame:
    """Select candidate shard files, excluding those of `target`, and add `stem` and `extension`."""
    return (
        listing.filter(
            "NOT contains(path, '/') AND right(path, 4) IN ('.shp', '.dbf', '.shx', '.prj', '.cpg')"
        )
        .selectExpr(
            "*", "left(path, length(path) - 4) AS stem", "right(path, 3) AS extension"
        )
        .filter(col("stem") != target.removesuffix(".shp"))
    )


def find_shards(
    spark: SparkSession,
    folder: folders.Folder,
    target: str = STALE_TARGET,
    contents: Sequence[str] = ("shp", "dbf"),
) -> DataFrame:
    """Return one row per shard: path, has_shx, has_prj, total_bytes, and the bytes of `contents`.

    For a filesystem folder, only the paths are grouped; the bytes are read after the shuffle.
    """
    if isinstance(folder, DataFrame):
        with_sizes = folder.withColumn("size_bytes", octet_length("content"))
        return _pivot_shard_files(
            select_shard_files(with_sizes, target), "content", contents
        )
    folder = folders.resolve_folder(spark, folder)
    paths = _pivot_shard_files(
        select_shard_files(folders.list_folder(spark, folder), target), "path", contents
    )
    return folders.read_file_contents(paths, folder, {ext: ext for ext in contents})


def with_shard_locations(names: DataFrame, folder: str) -> DataFrame:
    """Add fully qualified `shp` and `dbf` paths to rows whose `path` names a shard in `folder`.

    `scan` accepts these instead of bytes and opens the files itself, so no row holds a whole file.
    """
    root = lit(f"{files.qualify_path(names.sparkSession, folder)}/")
    stem = concat(root, expr("left(path, length(path) - 3)"))
    locations = {ext: concat(stem, lit(ext)) for ext in ("shp", "dbf")}
    return runtime.repartition_for_compute(names, "path").withColumns(locations)


def audit(shards: DataFrame, field: str = "DLBM") -> DataFrame:
    """Validate each shard, adding `status` ('ok' or the first error) and, if valid, `n_records`."""
    kernel = partial(_audit, field=field)
    audit_udf = batches.map_column(
        shards.sparkSession, kernel, "struct<status: string, n_records: bigint>"
    )
    # Catalyst cannot duplicate a nondeterministic call, so later filters do not re-parse the files.
    audited = shards.withColumn("found", audit_udf.asNondeterministic()("shp", "dbf"))
    return audited.select(*shards.columns, "found.*")


def scan(
    shards: DataFrame, field: str | None = "DLBM", keep: Sequence[str] = ("path",)
) -> DataFrame:
    """Parse each shard once into a summary row and, if it is readable, one row per record.

    A summary row has `status` and `n_records` as in `audit`, and `fields`, which maps each field to
    whether it is numeric. A record row has a 1-based record_no, the raw code and geom, and
    `stored_id` if this library wrote it. Without a `field`, it has all its `attributes` instead of
    a code, decoded with the encoding in the shard's `cpg` column.

    Shard sizes are heavily skewed, so the task that opens a shard only splits it into serialized
    chunks. The much more expensive conversion to rows runs after the chunks are repartitioned.
    """
    summary_schema = "status string, n_records bigint, fields map<string, boolean>"
    chunks = batches.flat_map_rows(
        shards,
        partial(_split_into_chunks, field=field),
        ["shp", "dbf"] if field else ["shp", "dbf", "cpg"],
        f"{summary_schema}, first_record int, portion binary",
        keep=list(dict.fromkeys(["path", *keep])),
    )
    rows = batches.flat_map_rows(
        runtime.repartition_for_compute(chunks, "path", "first_record"),
        _deserialize_chunks,
        ["portion"],
        f"""record_no int, code string, geom {geometry.GEOMETRY}, stored_id string,
            attributes map<string, string>""",
        [*keep, "status", "n_records", "fields"],
    )
    rows = rows.withColumn("stored_id", expr("try_cast(stored_id AS bigint)"))
    return rows.drop("fields", "attributes") if field else rows.drop("code")


def select_records(scanned: DataFrame) -> DataFrame:
    """Select the record rows from a `scan` result."""
    return scanned.filter("record_no IS NOT NULL").drop("status", "n_records", "fields")


def select_audit(scanned: DataFrame) -> DataFrame:
    """Select each shard's path, status and n_records from a `scan` result."""
    return scanned.filter("record_no IS NULL").select("path", "status", "n_records")


def read_records(
    shards: DataFrame, field: str = "DLBM", keep: Sequence[str] = ("path",)
) -> DataFrame:
    """Return the records of all readable shards; see `scan`."""
    return select_records(scan(shards, field, keep))


def with_crs_metadata(shards: DataFrame, srid: int) -> DataFrame:
    """Replace the binary `prj` column with crs_name, semi_major, inverse_flattening and `fit`.

    `fit` compares the CRS with `srid`, and is 'undeclared', 'projected', 'malformed', 'matching'
    or 'foreign'.
    """
    if srid not in WELL_KNOWN_TEXT:
        raise ValueError(f"SRID {srid} is none of {sorted(WELL_KNOWN_TEXT)}")
    kernel = partial(
        _parse_crs_metadata, wanted=GeographicCRS.parse(WELL_KNOWN_TEXT[srid].encode())
    )
    schema = "fit string, crs_name string, semi_major double, inverse_flattening double"
    parse_udf = batches.map_column(shards.sparkSession, kernel, f"struct<{schema}>")
    parsed = shards.withColumn("prj", parse_udf.asNondeterministic()("prj"))
    return parsed.select(*shards.drop("prj").columns, "prj.*")


def encode_records(features: DataFrame) -> DataFrame:
    """Replace `rings` with a bounding box and a `record` encoding each as a clockwise outer ring."""
    encode_udf = batches.map_column(
        features.sparkSession, _encode_solid_records, "binary"
    )
    return features.withColumns({**geometry.box(), "record": encode_udf("rings")}).drop(
        "rings"
    )


def write_shards(
    records: DataFrame, folder: str, field: str = "DLBM", srid: int | None = None
) -> DataFrame:
    """Write materialized records (stem, feature_id, label) to one shapefile per stem, in id order.

    The records were already encoded in parallel, so a single task only streams them to each file.
    A stem that exceeds the size limit rolls over to `<stem>.v<number>.shp`, still in id order.

    Returns one row per file: stem, volume, path, n_records, n_parts, n_vertices and label_sum.
    """
    if not 0 < len(field.encode()) <= 10 or field == ID_FIELD:
        raise ValueError(f"{field!r} cannot name the label field of a shapefile")
    records = records.select(
        "stem", expr("0L AS volume"), "feature_id", "label", "record", *BOX
    )
    headers = runtime.checkpoint(_build_header_rows(records))
    file_size = shapefile.shp_file_size(
        col("head.n_records"), col("head.content_bytes")
    )
    if not (oversized := headers.filter(file_size > MAX_FILE_BYTES)).isEmpty():
        records = runtime.checkpoint(_split_into_volumes(records, oversized))
        headers = _build_header_rows(records)

    location = files.qualify_path(records.sparkSession, folder)
    manifest = batches.stream_groups(
        records.unionByName(headers, allowMissingColumns=True),
        partial(_write, folder=location, field=field, srid=srid),
        ["stem", "volume"],
        ["feature_id", "label"],
        ["head", "feature_id", "label", "record"],
        "path string, n_records bigint, n_parts bigint, n_vertices bigint, label_sum bigint",
    )
    return runtime.checkpoint(manifest)


def _build_header_rows(records: DataFrame) -> DataFrame:
    """Build one row of header metadata per file, which sorts before that file's records."""
    sizes = expr("count(*) AS n_records"), expr("sum(length(record)) AS content_bytes")
    return records.groupBy("stem", "volume").agg(
        struct(*sizes, array(*aggregates.union_bounds(*BOX)).alias("box")).alias(
            "head"
        ),
        expr("max(length(record)) AS largest"),
    )


def _split_into_volumes(records: DataFrame, oversized: DataFrame) -> DataFrame:
    """Split oversized stems into volumes, leaving headroom in each for the largest record."""
    capacity = greatest(
        MAX_FILE_BYTES - shapefile.shp_file_size(1, col("largest")), lit(1)
    )
    capacities = runtime.with_join_hint(
        oversized.select("stem", capacity.alias("room"))
    )
    record_size = shapefile.shp_file_size(1, length("record")) - shapefile.HEADER_BYTES
    with_offsets = ordering.with_exclusive_prefix_sum(
        records.join(capacities, "stem"),
        "offset",
        record_size,
        ["feature_id"],
        ["stem"],
    )
    with_volumes = with_offsets.withColumn("volume", expr("offset div room")).select(
        records.columns
    )
    return records.join(capacities, "stem", "left_anti").unionByName(with_volumes)


def _pivot_shard_files(
    shard_files: DataFrame, column: str, extensions: Sequence[str]
) -> DataFrame:
    """Pivot to one row per shard, with the value of `column` for each of the given extensions."""
    has_file = [
        expr(f"any(extension = '{ext}') AS has_{ext}") for ext in ("shp", "shx", "prj")
    ]
    size = expr(
        "sum(if(extension IN ('shp', 'dbf', 'shx'), size_bytes, 0)) AS total_bytes"
    )
    pivoted = [
        expr(f"max(if(extension = '{ext}', {column}, NULL)) AS {ext}")
        for ext in extensions
    ]
    shards = shard_files.groupBy(expr("stem || '.shp' AS path")).agg(
        *has_file, size, *pivoted
    )
    return shards.filter("has_shp").drop("has_shp")


def _audit(shp: pa.Array, dbf: pa.Array, field: str) -> pa.Array:
    results = []
    for pair in zip(shp, dbf):
        try:
            results.append(
                ("ok", len(shapefile.parse(*(file.as_py() for file in pair), field)[0]))
            )
        except DecodeError as error:
            results.append((str(error), None))
    return pa.array(
        results, pa.struct({"status": pa.string(), "n_records": pa.int64()})
    )


def _parse_crs_metadata(contents: pa.Array, wanted: GeographicCRS) -> pa.Array:
    def parse_prj(content: bytes | None) -> tuple:
        if content is None:
            return "undeclared", None, None, None
        try:
            crs = GeographicCRS.parse(content)
        except DecodeError as error:
            return str(error), None, None, None
        match_status = "matching" if crs.matches(wanted) else "foreign"
        return match_status, crs.name, crs.semi_major, crs.inverse_flattening

    ellipsoid_fields = dict.fromkeys(("semi_major", "inverse_flattening"), pa.float64())
    result_type = pa.struct(
        {"fit": pa.string(), "crs_name": pa.string(), **ellipsoid_fields}
    )
    return pa.array(map(parse_prj, contents.to_pylist()), result_type)


def _split_into_chunks(*columns: pa.Array, field: str | None) -> Iterator[tuple]:
    for row, contents in enumerate(zip(*columns)):
        shp, dbf, *cpg = (content.as_py() for content in contents)
        if isinstance(shp, str):
            shp = files.read_or_mmap(shp)
            dbf = files.read_or_mmap(dbf)
        encoding = shapefile.parse_cpg_encoding(*cpg) if cpg else "utf-8"
        try:
            shapes, table = shapefile.parse(shp, dbf, field, encoding)
        except DecodeError as error:
            yield batches.single_row_batch(row, str(error), None, None, None, None)
            continue
        yield batches.single_row_batch(
            row, "ok", len(shapes), table.is_number, None, None
        )
        for start in range(0, len(shapes), PORTION_RECORDS):
            chunk_slice = slice(start, min(start + PORTION_RECORDS, len(shapes)))
            field_names = () if field else table.fields
            values = {
                name: table.texts(name, chunk_slice, encoding) for name in field_names
            }
            attributes = [dict(zip(values, record)) for record in zip(*values.values())]
            chunk = pa.record_batch(
                [
                    np.arange(chunk_slice.start, chunk_slice.stop) + 1,
                    table.texts(field, chunk_slice),
                    shapes.geometries(chunk_slice),
                    table.texts(ID_FIELD, chunk_slice),
                    attributes or [None] * (chunk_slice.stop - start),
                ],
                schema=_PORTION,
            )
            yield batches.single_row_batch(
                row, None, None, None, start, chunk.serialize().to_pybytes()
            )


def _deserialize_chunks(portions: pa.Array) -> Iterator[tuple]:
    summary_rows = np.flatnonzero(portions.is_null())
    yield summary_rows, *(
        pa.nulls(len(summary_rows), dtype) for dtype in _PORTION.types
    )
    for row in np.flatnonzero(portions.is_valid()):
        chunk = pa.ipc.read_record_batch(portions[row].as_buffer(), _PORTION)
        yield np.full(len(chunk), row), *chunk.columns


def _encode_solid_records(column: pa.Array) -> pa.Array:
    rings = Rings.from_arrow(column)
    records = shapefile.encode_records(rings.turned(rings.double_areas() > 0)).cast(
        pa.binary()
    )
    has_rings = np.bincount(rings.owner, minlength=len(column)) > 0
    return records.take(pa.array(np.cumsum(has_rings) - 1, mask=~has_rings))


def _write(
    stem: str,
    volume: int,
    rows: Iterator[pa.RecordBatch],
    folder: str,
    field: str,
    srid: int | None,
) -> Iterator[tuple]:
    name = f"{stem}.v{volume:05}" if volume else stem
    first_batch = next(rows)
    label_sum = 0
    if srid in WELL_KNOWN_TEXT:
        files.write_bytes(f"{folder}/{name}.prj", WELL_KNOWN_TEXT[srid].encode())

    # Shards are discovered by their .shp file, so commit it last, once its sidecars are complete.
    with ExitStack() as stack:
        file_contexts = (
            files.writing(f"{folder}/{name}.{ext}") for ext in ("shp", "shx", "dbf")
        )
        writer = shapefile.ShapefileWriter(*map(stack.enter_context, file_contexts))
        writer.start([field, ID_FIELD], **first_batch["head"][0].as_py())
        for batch in filter(len, itertools.chain([first_batch[1:]], rows)):
            labels = batch["label"].to_numpy()
            writer.add(batch["record"], labels, batch["feature_id"].to_numpy())
            label_sum += labels.sum()
        writer.finish()
    yield batches.single_row_batch(
        f"{name}.shp", writer.n_records, writer.n_rings, writer.n_points, label_sum
    )
