"""Helpers for applying NumPy kernels to DataFrames using Arrow record batches."""

from __future__ import annotations

import io
import itertools
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from landloom import runtime
from landloom.kernels import ragged
from landloom.sources import files

Kernel = Callable[..., Iterable[tuple]]

BUNDLE_BYTES = 1 << 19
# Spark config for actions that send large rows (whole tiles or file chunks) to Python workers.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        app_id = spark.sparkContext.applicationId
        # A package imported from an archive was already distributed with --py-files.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_path = files.qualify_path(
            spark, runtime.get_unique_work_dir(spark, package_dir.name) + ".zip"
        )
        files.write_bytes(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_app_ids.add(app_id)


def map_column(
    spark: SparkSession, kernel: Callable, result_type: str
) -> Callable[..., Column]:
    """Wrap `kernel` in an Arrow UDF. It must map Arrow arrays to one array of the same length."""
    ship_package(spark)
    return arrow_udf(lambda *columns: kernel(*columns), result_type)


def flat_map_rows(
    frame: DataFrame,
    kernel: Kernel,
    inputs: Sequence[str],
    outputs: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Map each input row to zero or more output rows, without a shuffle.

    `kernel` receives the `inputs` columns of one batch as Arrow arrays. It yields tuples of
    equal-length arrays: the source row index of each output row, followed by the `outputs`.
    The `keep` columns (by default, all non-input columns) are copied from the source row.
    """
    ship_package(frame.sparkSession)
    keep = (
        [name for name in frame.columns if name not in inputs]
        if keep is None
        else list(keep)
    )
    schema, build_batch = _result_builder(frame, keep, outputs)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, *output_arrays in kernel(
                *(batch.column(name) for name in inputs)
            ):
                if len(row_indices):
                    yield build_batch(
                        [batch.column(name).take(row_indices) for name in keep],
                        output_arrays,
                    )

    projected_df = frame.select(*dict.fromkeys([*keep, *inputs]))
    return projected_df.mapInArrow(
        lambda batches: _coalesce_batches(apply_kernel(batches)), schema
    )


def map_groups(
    frame: DataFrame,
    kernel: Kernel,
    keys: Sequence[str],
    inputs: Sequence[str],
    outputs: str,
) -> DataFrame:
    """Apply `kernel` to each group. The caller must choose keys that bound the group size.

    `kernel` receives the values of `keys`, followed by the group's `inputs` as Arrow arrays. It
    yields the `outputs` as tuples of equal-length arrays, which are appended to the key columns.
    """
    ship_package(frame.sparkSession)
    schema, build_batch = _result_builder(frame, keys, outputs)

    def apply_kernel(key, group):
        key_values = [value.as_py() for value in key]
        columns = [group.column(name).combine_chunks() for name in inputs]
        results = [
            build_batch(
                [pa.repeat(value, len(output_arrays[0])) for value in key],
                output_arrays,
            )
            for output_arrays in kernel(*key_values, *columns)
        ]
        return pa.Table.from_batches(results) if results else pa.table({})

    groups = runtime.repartition_for_compute(
        frame.select(*keys, *inputs), *keys
    ).groupBy(*keys)
    return groups.applyInArrow(apply_kernel, schema)


def stream_groups(
    frame: DataFrame,
    kernel: Kernel,
    keys: Sequence[str],
    order: Sequence[str],
    inputs: Sequence[str],
    outputs: str,
) -> DataFrame:
    """Like `map_groups`, for groups that may not fit in memory, such as all rows of one file.

    `kernel` receives the values of `keys`, followed by an iterator of record batches containing
    the group's `inputs`, sorted by `order`.
    """
    ship_package(frame.sparkSession)
    schema, build_batch = _result_builder(frame, keys, outputs)

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start, size in zip(*_group_by_keys(batch, keys)):
                yield [batch[key][start] for key in keys], batch.select(inputs).slice(
                    start, size
                )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in itertools.groupby(
            split_by_key(batches), lambda keyed_batch: keyed_batch[0]
        ):
            for output_arrays in kernel(
                *(value.as_py() for value in key), (batch for _, batch in group)
            ):
                yield build_batch(
                    [pa.repeat(value, len(output_arrays[0])) for value in key],
                    output_arrays,
                )

    sorted_df = runtime.repartition_for_compute(frame, *keys).sortWithinPartitions(
        *keys, *order
    )
    return sorted_df.select(*keys, *inputs).mapInArrow(
        lambda batches: _coalesce_batches(apply_kernel(batches)), schema
    )


def reduce_groups(
    frame: DataFrame,
    kernel: Callable,
    keys: Sequence[str],
    inputs: Sequence[str],
    outputs: str,
) -> DataFrame:
    """Aggregate each group to one row. Intended for high-cardinality keys.

    A task holds one batch of rows and at most one group in memory.

    `kernel` receives *parts*: list arrays holding consecutive chunks of the sorted `inputs` for
    the same groups. Small groups share one part, while a large group is passed on its own as
    several parts. It returns the `outputs` as arrays with one value per group.
    """
    ship_package(frame.sparkSession)
    keys, inputs = list(keys), list(inputs)
    schema, build_batch = _result_builder(frame, keys, outputs)

    def iter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            starts, sizes = _group_by_keys(batch, keys)
            group_keys = batch.select(keys).take(starts)
            grouped_rows = ragged.to_list_array(
                sizes, batch.select(inputs).to_struct_array()
            )
            # Only the first and last groups can span a batch boundary.
            for start, end in itertools.pairwise(
                sorted({0, 1, len(starts) - 1, len(starts)})
            ):
                yield group_keys[start:end], grouped_rows.take(np.arange(start, end))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_keys, parts in itertools.groupby(
            iter_parts(filter(len, batches)), lambda part: part[0]
        ):
            yield build_batch(
                group_keys.columns, kernel([grouped_rows for _, grouped_rows in parts])
            )

    # Sort by the hash first because Spark sorts fastest with a high-cardinality leading key.
    partitioned_df = runtime.repartition_for_compute(
        frame.select(*keys, *inputs), *keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(F.hash(*keys), *keys, *inputs)
    return sorted_df.mapInArrow(
        lambda batches: _coalesce_batches(apply_kernel(batches)), schema
    )


def single_row_batch(*values: object) -> tuple:
    """Wrap scalar values as a single-row kernel output."""
    return tuple([value] for value in values)


def _group_by_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    codes = (batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys)
    return ragged.groups(*codes)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches (e.g. one per file), since each costs a message to the JVM."""
    pending, pending_bytes = [], 0
    for batch in batches:
        # Flush first to avoid copying a batch that already meets the target size.
        if pending and batch.get_total_buffer_size() >= BUNDLE_BYTES:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch)
        pending_bytes += batch.get_total_buffer_size()
        if pending_bytes >= BUNDLE_BYTES:
            yield pa.concat_batches(pending) if len(pending) > 1 else batch
            pending, pending_bytes = [], 0
        del batch
    if pending:
        yield pa.concat_batches(pending)


def _result_builder(
    frame: DataFrame, passthrough_cols: Sequence[str], outputs: str
) -> tuple[StructType, Callable[[list, Sequence], pa.RecordBatch]]:
    output_fields = StructType.fromDDL(outputs).fields
    schema = StructType(
        [frame.schema[name] for name in passthrough_cols] + output_fields
    ).toNullable()
    column_names = schema.names
    output_types = [to_arrow_type(field.dataType) for field in output_fields]

    def build_batch(
        passthrough_arrays: list, output_arrays: Sequence
    ) -> pa.RecordBatch:
        typed_arrays = [
            (
                pa.array(values, dtype)
                if isinstance(values, np.ndarray | list)
                else values.cast(dtype)
            )
            for values, dtype in zip(output_arrays, output_types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + typed_arrays, column_names
        )

    return schema, build_batch
