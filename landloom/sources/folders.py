"""List, read and write the files in a folder as DataFrames.

Spark's `binaryFile` source skips empty files and names that start with '_' or '.'. Input folders
contain both, and audits must include them, so the executors list and read the files directly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from landloom import batches, runtime
from landloom.sources import files
from landloom.sources.store import Store

# The path of a folder, or a table with one row per file and its `path` relative to that folder.
Folder = str | DataFrame

# Name of the store folder in which a job publishes its shapefiles or images as one set, so listing
# that folder never returns files from a run on different input.
FILE_SET = "set"

_ENTRIES_AT_ONCE = 10_000


def list_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List the files in a folder as path (relative), size_bytes and modified_at (UTC).

    Recursive listing is breadth-first, with each level's folders distributed across the cluster.
    """
    kernel = partial(_list_entries, root=files.qualify_path(spark, folder))
    schema = (
        "path string, size_bytes bigint, modified_at timestamp_ntz, is_file boolean"
    )
    prefixes = spark.sql("SELECT '' AS prefix")
    listings = []
    while True:
        listings.append(
            runtime.checkpoint(
                batches.flat_map_rows(prefixes, kernel, ["prefix"], schema)
            )
        )
        subfolders = (
            listings[-1].filter("NOT is_file").selectExpr("path || '/' AS prefix")
        )
        if not recursive or subfolders.isEmpty():
            return reduce(DataFrame.union, listings).filter("is_file").drop("is_file")
        prefixes = runtime.repartition_for_compute(subfolders, "prefix")


def stream_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files that arrive directly in a folder as path, modified_at and content.

    Uses Spark's `binaryFile` source, so empty and hidden files are skipped. A file must be fully
    written when it appears.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    file_stream = spark.readStream.format("binaryFile").schema(schema).load(folder)
    return file_stream.selectExpr(
        "substring_index(path, '/', -1) AS path",
        "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS modified_at",
        "content",
    )


def resolve_folder(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest file set published in `folder`, or `folder` if none exists."""
    store = Store(spark, folder)
    return store.path(FILE_SET) if FILE_SET in store else folder


def read_file_contents(
    paths: DataFrame, folder: str, contents: dict[str, str]
) -> DataFrame:
    """Read files on the executors. `contents` maps each new binary column to its path column.

    Rows are yielded as they are read, so a task never holds all of its files in memory at once.
    """
    kernel = partial(
        _read_file_contents, root=files.qualify_path(paths.sparkSession, folder)
    )
    path_columns = list(contents.values())
    passthrough_columns = [name for name in paths.columns if name not in contents]
    schema = ", ".join(f"{name} binary" for name in contents)
    return batches.flat_map_rows(
        runtime.repartition_for_compute(paths, *path_columns),
        kernel,
        path_columns,
        schema,
        passthrough_columns,
    )


def write_files(rows: DataFrame, folder: str) -> None:
    """Write each row's `content` to its relative `path`, directly from the executors."""
    kernel = partial(_write, root=files.qualify_path(rows.sparkSession, folder))
    batches.flat_map_rows(
        rows, kernel, ["path", "content"], "size_bytes bigint", keep=[]
    ).count()


def _write(paths: pa.Array, contents: pa.Array, root: str) -> Iterator[tuple]:
    for path, content in zip(paths, contents):
        files.write_bytes(f"{root}/{path.as_py()}", content.as_py())
    yield np.arange(len(paths)), pc.binary_length(contents)


def _list_entries(prefixes: pa.Array, root: str) -> Iterator[tuple]:
    for row_index, prefix in enumerate(prefixes.to_pylist()):
        for batch in itertools.batched(
            files.list_entries(f"{root}/{prefix}"), _ENTRIES_AT_ONCE
        ):
            records = [
                (
                    prefix + entry.base_name,
                    entry.size,
                    (entry.mtime_ns or 0) // 1000,
                    entry.is_file,
                )
                for entry in batch
            ]
            yield [row_index] * len(records), *map(list, zip(*records))


def _read_file_contents(*columns: pa.Array, root: str) -> Iterator[tuple]:
    for row_index, paths in enumerate(zip(*(column.to_pylist() for column in columns))):
        contents = [path and files.read_bytes(f"{root}/{path}") for path in paths]
        yield batches.single_row_batch(row_index, *contents)
