"""Single-file I/O on any filesystem that Arrow supports: local, HDFS, S3, GCS and Azure."""

from __future__ import annotations

import contextlib
import mmap
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

MAX_HELD_BYTES = 4 << 20

_BUFFER_BYTES = 1 << 16


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify `path` as Spark does, including its scheme, so all tasks resolve it alike."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def read_bytes(location: str) -> bytes:
    filesystem, path = _resolve(location)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def read_or_mmap(location: str) -> bytes | mmap.mmap:
    """Read a small file into memory, or memory-map a local temporary copy of a large one."""
    with open_file(location) as source:
        if source.size() <= MAX_HELD_BYTES:
            return source.read()
        with tempfile.TemporaryFile() as temp_file:
            shutil.copyfileobj(source, temp_file, MAX_HELD_BYTES)
            temp_file.flush()
            return mmap.mmap(temp_file.fileno(), 0, access=mmap.ACCESS_READ)


def write_bytes(location: str, content: bytes) -> None:
    with writing(location) as stream:
        stream.write(content)


@contextlib.contextmanager
def writing(location: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that is committed to `location` only if the block succeeds.

    Each attempt writes to a unique hidden temporary file and then renames it, so retried and
    speculative tasks are safe. An existing file with identical content is left untouched.
    """
    filesystem, path = _resolve(location)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    is_committed = False
    try:
        with filesystem.open_output_stream(
            temp_path, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        if not _have_equal_contents(filesystem, temp_path, path):
            filesystem.move(temp_path, path)
            is_committed = True
    finally:
        if not is_committed:
            with contextlib.suppress(OSError):
                filesystem.delete_file(temp_path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve(location)
    return filesystem.open_input_file(path)


def make_folder(location: str) -> None:
    filesystem, path = _resolve(location)
    filesystem.create_dir(path)


def exists(location: str) -> bool:
    filesystem, path = _resolve(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_entries(folder: str) -> list[fs.FileInfo]:
    """List the files and subfolders of `folder`, non-recursively."""
    filesystem, path = _resolve(folder)
    return filesystem.get_file_info(fs.FileSelector(path))


def _have_equal_contents(system: fs.FileSystem, *paths: str) -> bool:
    if len({info.size for info in system.get_file_info(list(paths))}) > 1:
        return False
    with system.open_input_file(paths[0]) as first, system.open_input_file(
        paths[1]
    ) as second:
        chunks = iter(lambda: first.read(_BUFFER_BYTES), b"")
        return all(chunk == second.read(len(chunk)) for chunk in chunks)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve `location` to a filesystem and a path.

    Parsed manually because a URI parser would alter file names containing spaces, '%' or '#'.
    """
    scheme, separator, rest = location.partition("://")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), rest or location.removeprefix("file:")
    authority, _, path = rest.partition("/")
    filesystem, root = _get_remote_filesystem(
        "s3" if scheme == "s3a" else scheme, authority
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


@lru_cache
def _get_remote_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
