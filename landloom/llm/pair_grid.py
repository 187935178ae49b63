"""Verify many candidate pairs of large values without shuffling both values for every pair.

Nodes are hash-partitioned into blocks, and each pair is verified in the grid *cell* of its two
blocks. A node's content is compressed and sent to a cell once, however many partners it has there.
Every pair is still verified, so runtime scales with the number of pairs, but even the pairs of a
single large cluster are distributed across all cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landloom import batches
from landloom.kernels import ragged
from landloom.llm import texts
from landloom.llm.storage import Materializer
from landloom.operators.joins import semi_join

# Expected maximum content size per cell, and the content size per predicate call.
CELL_BYTES, BYTES_AT_ONCE = 32 << 20, 8 << 20
PAIRS_AT_ONCE = 500_000


def count_pairs(adjacency_df: DataFrame) -> int:
    """Count the pairs listed in (node, partners) rows."""
    return adjacency_df.selectExpr("nvl(sum(size(partners)), 0)").first()[0]


def merged(adjacency_df: DataFrame, both_ways: bool = False) -> DataFrame:
    """Merge materialized (node, partners) rows into one row per node with distinct `partners`."""
    n_pairs = count_pairs(adjacency_df) * (1 + both_ways)
    n_shards = max(
        n_pairs // PAIRS_AT_ONCE + 1,
        adjacency_df.sparkSession.sparkContext.defaultParallelism,
    )

    def partition_pairs(nodes: pa.Array, partners: pa.Array) -> Iterator[tuple]:
        for _, a, b in _iter_pairs(nodes, partners):
            a, b = (
                _deduplicate_pairs(np.append(a, b), np.append(b, a))
                if both_ways
                else _deduplicate_pairs(a, b)
            )
            shards, *packed = texts.pack_by_destination(_blocks(a, n_shards), a, b)
            yield np.zeros_like(shards), shards, *packed

    def merge_shard(_shard: int, *packed: pa.Array) -> Iterator[tuple]:
        a, b = _deduplicate_pairs(
            *(ragged.unpack(endpoints, np.int64)[0] for endpoints in packed)
        )
        starts, sizes = ragged.groups(a)
        yield a[starts], ragged.to_list_array(sizes, b)

    schema = "shard bigint, a binary, b binary"
    sharded_df = batches.flat_map_rows(
        adjacency_df, partition_pairs, ["node", "partners"], schema, keep=()
    )
    schema = "node bigint, partners array<bigint>"
    return batches.map_groups(
        sharded_df, merge_shard, ["shard"], ["a", "b"], schema
    ).drop("shard")


def verify_pairs(
    adjacency_df: DataFrame,
    contents_df: DataFrame,
    predicate: Callable[[pa.Array, pa.Array], np.ndarray],
    n_slices: int,
    materialize: Materializer,
) -> Iterator[DataFrame]:
    """Yield the pairs (a, b) that satisfy `predicate`, one DataFrame per slice of the cells.

    `adjacency_df` holds materialized (node, partners) rows and `contents_df` holds materialized
    (node, text) rows. Materialize each slice and release its shuffle before starting the next.
    """
    adjacency_df = materialize(merged(adjacency_df, both_ways=True))
    candidate_contents_df = semi_join(
        contents_df.toDF("node", "content"), adjacency_df.select("node")
    )
    nodes_df = materialize(
        candidate_contents_df.join(adjacency_df.hint("merge"), "node")
    )
    n_bytes = nodes_df.selectExpr(
        "sum(bigint(octet_length(content)) * size(partners))"
    ).first()[0]
    # More cells mean more content replication, so use just enough to keep all cores busy.
    n_cores = adjacency_df.sparkSession.sparkContext.defaultParallelism
    n_cells = max((n_bytes or 0) / CELL_BYTES, 2 * n_cores * n_slices)
    n_blocks = math.ceil(math.sqrt(2 * n_cells))

    def partition_by_cell(
        slice_id: int, nodes: pa.Array, contents: pa.Array, partners: pa.Array
    ) -> Iterator[tuple]:
        for pair_rows, a, b in _iter_pairs(nodes, partners):
            blocks = _blocks(a, n_blocks), _blocks(b, n_blocks)
            low = np.minimum(*blocks)
            high = np.maximum(*blocks)
            cells = high * (high + 1) // 2 + low
            slice_pairs = np.flatnonzero(cells % n_slices == slice_id)
            slice_pairs = slice_pairs[ragged.order_by(cells[slice_pairs])]
            for start, size in zip(*ragged.groups(cells[slice_pairs])):
                cell_pairs = slice_pairs[start : start + size]
                (row_starts, _), is_higher = (
                    ragged.groups(pair_rows[cell_pairs]),
                    a[cell_pairs] < b[cell_pairs],
                )
                rows = pair_rows[cell_pairs[row_starts]]
                sizes = np.add.reduceat(is_higher, row_starts, dtype=np.int64)
                higher_partners = ragged.to_list_array(sizes, b[cell_pairs[is_higher]])
                columns = nodes.take(rows), contents.take(rows), higher_partners
                yield batches.single_row_batch(
                    0, cells[cell_pairs[0]], _serialize_columns(*columns)
                )

    def verify_cell(_cell: int, packed: pa.Array) -> Iterator[tuple]:
        nodes, contents, partners = _deserialize_columns(packed)
        sizes = np.diff(ragged.unpack(contents)[1])
        node_ids = nodes.to_numpy()
        order = np.argsort(node_ids)
        for left_rows, _, b in _iter_pairs(nodes, partners):
            right_rows = order[np.searchsorted(node_ids, b, sorter=order)]
            # A call's cost can depend on its longest pair, so batch long pairs together.
            by_size = np.argsort(sizes[left_rows] + sizes[right_rows])
            left_rows = left_rows[by_size]
            right_rows = right_rows[by_size]
            for chunk in ragged.chunk_slices(
                sizes[left_rows] + sizes[right_rows], BYTES_AT_ONCE
            ):
                is_match = predicate(
                    contents.take(left_rows[chunk]), contents.take(right_rows[chunk])
                )
                yield node_ids[left_rows[chunk][is_match]], node_ids[
                    right_rows[chunk][is_match]
                ]

    for slice_id in range(n_slices):
        schema = "cell bigint, rows binary"
        cells_df = batches.flat_map_rows(
            nodes_df, partial(partition_by_cell, slice_id), nodes_df.columns, schema
        )
        verified_df = batches.map_groups(
            cells_df, verify_cell, ["cell"], ["rows"], "a bigint, b bigint"
        )
        yield verified_df.drop("cell")


def _iter_pairs(nodes: pa.Array, partners: pa.Array) -> Iterator[tuple]:
    """Yield the row index and both endpoints of every listed pair, in chunks."""
    sizes = ragged.list_sizes(partners)
    for chunk in ragged.chunk_slices(sizes, PAIRS_AT_ONCE):
        pair_rows = ragged.parent_indices(sizes[chunk]) + chunk.start
        yield pair_rows, nodes.to_numpy()[pair_rows], partners[
            chunk
        ].flatten().to_numpy()


def _deduplicate_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs, grouped by `a`."""
    left, right = (pa.array(endpoints).dictionary_encode() for endpoints in (a, b))
    codes = np.sort(
        left.indices.to_numpy().astype(np.int64) << 32 | right.indices.to_numpy()
    )
    codes = codes[ragged.groups(codes)[0]]
    return (
        left.dictionary.to_numpy()[codes >> 32],
        right.dictionary.to_numpy()[codes & 0xFFFFFFFF],
    )


def _blocks(nodes: np.ndarray, n_blocks: int) -> np.ndarray:
    return (texts.mix64(nodes.view(np.uint64)) % n_blocks).view(np.int64)


def _serialize_columns(*columns: pa.Array) -> bytes:
    batch = pa.record_batch(list(columns), ["node", "content", "partners"])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_columns(packed: pa.Array) -> list[pa.Array]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in packed
    ]
    return [column.combine_chunks() for column in pa.concat_tables(tables).columns]
