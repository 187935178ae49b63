"""Generate candidate pairs for line edit similarity using MinHash LSH over character n-grams.

Changing one word alters a short line's SimHash substantially, but preserves most of its n-grams.
Each line therefore gets a key in each of many LSH tables, and lines with equal keys share a bucket.
Two lines in a bucket are a candidate pair unless their lengths or sketches differ too much. Bucket
sizes are not capped.

The search is probabilistic. It almost always finds word-level edits, but can miss a pair near the
threshold whose scattered single-character edits leave few n-grams intact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from landloom import batches, runtime
from landloom.kernels import ragged
from landloom.llm import simhash, texts
from landloom.llm.expressions import let
from landloom.llm.storage import Materializer

KeyShapes = Sequence[tuple[float, int, int]]

N_TABLES = 64
# Each shape is (maximum length of a pair's longer line, n-gram width, n-grams per key).
KEY_SHAPES = ((16, 2, 2), (40, 3, 2), (80, 4, 2), (240, 12, 1), (math.inf, 14, 1))

# A sketch stores four bits of each MinHash. Unrelated lines match on 1/16 of the values by chance,
# and lines with 20% of their characters changed at random match on about a third.
SKETCH_WIDTH = 4
SKETCH_SIZE = 128
MIN_AGREEING = 28
DESCRIPTION = "size int, sketch binary"

# Approximate number of copies of each sketch shuffled per search pass, which bounds disk usage.
COPIES_PER_PASS = 4
# Minimum line count at which the keys are split into two sequential searches.
MIN_LINES_TO_SEPARATE = 100_000
# Buckets with at least this many lines are compared in length order, one block of pairs at a time.
LARGE_BUCKET = 48

_PAIRS_AT_ONCE, _LINES_AT_ONCE = 1 << 15, 1 << 14
# Sized so that an n-gram batch fits in the CPU cache and a text chunk has many lines of each length.
_GRAMS_AT_ONCE, _BYTES_AT_ONCE = 28 << 10, 4 << 20
_BLOCK_BITS = 14
_ANY_SIZE = 2**32 - 1
# Lower bound of each one-byte length class ("grade"): exact up to 64, then in steps of about 3%.
_GRADE_STARTS = np.append(np.arange(64), np.geomspace(64, 1 << 15, 192).round())


def compute_minhashes(lines: list[str], width: int, n_bins: int) -> np.ndarray:
    """Return each line's minimum n-gram hash per bin (Dahlgaard, Knudsen and Thorup, 2017).

    The n-grams are rehashed into the bins until no bin is empty. Every occurrence of an n-gram
    counts, so a line with few distinct n-grams stays similar to its edited copies. Since edits
    cannot move an n-gram far, each is tagged with its zone: about a third of the line, starting at
    a random boundary.
    """
    padding = "\0" * (min(width, SKETCH_WIDTH) - 1)
    sizes = np.maximum(
        np.array(list(map(len, lines)), np.int64) + 2 * len(padding) - width + 1, 1
    )
    minhashes = np.empty((len(lines), n_bins), np.uint64)
    for rows in _batch_by_size(sizes):
        span = int(sizes[rows[-1]]) + width - 1
        padded = [
            padding,
            *(lines[row].ljust(span, "\0") for row in rows.tolist()),
            "\0" * width,
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        ngrams = texts.window_hashes(texts.mix64(code_points.astype(np.uint64)), width)
        ngrams = ngrams[: len(rows) * span].reshape(-1, span)[:, : sizes[rows[-1]]]
        minhashes[rows] = _min_hash_per_bin(_tag_ngrams(ngrams, sizes[rows]), n_bins)
    return minhashes


def keys(
    lines: list[str], percent: int, shapes: KeyShapes = KEY_SHAPES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield line indices and LSH keys for every shape that a `percent`-similar line may have."""
    sizes = np.array(list(map(len, lines)))
    for max_length, width, n_grams in shapes:
        rows = np.flatnonzero(_has_shape(sizes, max_length, percent))
        if len(rows):
            selected = [lines[row] for row in rows.tolist()]
            minhashes = compute_minhashes(
                selected, _scale_width(width, percent), N_TABLES * n_grams
            )
            yield np.repeat(rows, N_TABLES), texts.mix64(
                sum(minhashes.reshape(-1, n_grams).T)
            )


def sketches(lines: list[str], percent: int) -> np.ndarray:
    """Return each line's sketch as a row of integers, two per bit plane of the MinHashes."""
    values = compute_minhashes(
        lines, _scale_width(SKETCH_WIDTH, percent), SKETCH_SIZE
    ).astype(np.uint8)
    return np.hstack([np.packbits(values & 1 << bit, axis=1) for bit in range(4)]).view(
        np.uint64
    )


def describe(spellings: pa.Array, percent: int) -> tuple[list[int], pa.Array]:
    """Compute the `DESCRIPTION` columns: each line's length and its sketch as a binary value."""
    lines = texts.strings(spellings)
    rows = np.vstack(
        [sketches(list(batch), percent) for batch in batched(lines, _LINES_AT_ONCE)]
    )
    offsets = np.arange(len(rows) + 1) * rows.shape[1]
    return list(map(len, lines)), ragged.pack(rows.ravel(), offsets)


def sketches_match(
    left: np.ndarray, right: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Return whether each pair of sketches is similar enough for their lines to be compared.

    The threshold is lower for the smallest `sizes`, where two edits can change most n-grams.
    """
    return _count_mismatches(left.T, right.T) <= _max_mismatches(sizes)


def split_key_shapes(lines: DataFrame, percent: int) -> list[KeyShapes]:
    """Split the key shapes into two parts with similar key counts if the input is large.

    `lines` must be materialized and have a `size` column. Keys of different shapes never match, so
    one search can free its disk space before the next starts.
    """
    if lines.count() < MIN_LINES_TO_SEPARATE:
        return [KEY_SHAPES]
    totals = np.cumsum(_count_lines_per_shape(lines, percent, KEY_SHAPES))
    split_index = int(np.abs(2 * totals[:-1] - totals[-1]).argmin()) + 1
    return [KEY_SHAPES[:split_index], KEY_SHAPES[split_index:]]


def in_shared_buckets(
    lines: DataFrame, percent: int, keep: Materializer, shapes: KeyShapes = KEY_SHAPES
) -> DataFrame:
    """Return the `node`, `size`, `sketch` and `buckets` of lines that share at least one bucket.

    `lines` holds materialized (serial, node, spelling) rows. Most keys are unique to one line, so
    keys are shuffled without sketches, each with two bytes of its serial and a one-byte length
    class. A line is excluded from a bucket that has no other line of similar length. Adjacent rows
    should have adjacent serials.

    Lines that are searched more than once can include the precomputed columns from `describe`.
    """
    if "sketch" not in lines.columns:
        kernel = partial(describe, percent=percent)
        lines = keep(
            texts.map_texts(lines, kernel, DESCRIPTION, "spelling", lines.columns)
        )
    n_keys = sum(_count_lines_per_shape(lines, percent, shapes)) * N_TABLES
    shape_filters = (_has_shape(col("size"), shape[0], percent) for shape in shapes)
    lines = lines.filter(reduce(or_, shape_filters))
    n_shards = max(
        math.ceil(n_keys / simhash.SHARD_SIZE),
        runtime.get_num_partitions(lines.sparkSession),
    )

    def partition_keys(serials: pa.Array, spellings: pa.Array) -> Iterator[tuple]:
        serials = serials.to_numpy()
        classes = _length_classes(pc.utf8_length(spellings).to_numpy())
        for start, size in zip(*ragged.groups(serials >> 16)):
            key_batches = [
                (start + rows[indices], hashes)
                for rows, chunk in texts.iter_chunks(
                    spellings.slice(start, size), _BYTES_AT_ONCE
                )
                for indices, hashes in keys(texts.strings(chunk), percent, shapes)
            ]
            indices, hashes = map(np.concatenate, zip(*key_batches))
            columns = (
                serials.astype(np.uint16)[indices],
                hashes.astype(np.uint32),
                classes[indices],
            )
            shards, *packed = texts.pack_by_destination(
                (hashes >> 32) % n_shards, *columns
            )
            bases = np.full_like(shards, serials[start] >> 16 << 16)
            yield np.zeros_like(shards), shards, bases, *packed

    def filter_shared_keys(
        _shard: int,
        bases: pa.Array,
        positions: pa.Array,
        hashes: pa.Array,
        classes: pa.Array,
    ) -> Iterator[tuple]:
        positions, offsets = ragged.unpack(positions, np.uint16)
        serials = np.repeat(bases.to_numpy(), np.diff(offsets)) + positions
        hashes = ragged.unpack(hashes, np.uint32)[0]
        sorted_keys = np.sort(hashes.astype(np.int64) << 32 | np.arange(len(hashes)))
        _, sizes = ragged.groups(sorted_keys >> 32)
        shared = sorted_keys[np.repeat(sizes > 1, sizes)] & 0xFFFFFFFF
        shared = shared[
            _has_similar_length_peer(
                hashes[shared], ragged.unpack(classes)[0][shared], percent
            )
        ]
        yield texts.pack_by_destination(
            serials[shared] >> _BLOCK_BITS, positions[shared], hashes[shared]
        )

    def collect_buckets(
        block: int, shards: pa.Array, positions: pa.Array, hashes: pa.Array
    ) -> Iterator[tuple]:
        positions, offsets = ragged.unpack(positions, np.uint16)
        buckets = np.repeat(shards.to_numpy() << 32, np.diff(offsets))
        buckets |= ragged.unpack(hashes, np.uint32)[0]
        order = np.argsort(positions, kind="stable")
        starts, sizes = ragged.groups(positions[order])
        serials = positions[order[starts]].astype(np.int64) | block << _BLOCK_BITS
        yield serials, ragged.to_list_array(sizes, buckets[order])

    schema = "shard bigint, base bigint, places binary, hashes binary, grades binary"
    sharded = batches.flat_map_rows(
        lines, partition_keys, ["serial", "spelling"], schema, keep=()
    )
    schema = "block bigint, places binary, hashes binary"
    shared_keys = keep(
        batches.map_groups(
            sharded, filter_shared_keys, ["shard"], sharded.columns[1:], schema
        )
    )
    schema = "serial bigint, buckets array<bigint>"
    buckets = batches.map_groups(
        shared_keys, collect_buckets, ["block"], ["shard", "places", "hashes"], schema
    )
    line_sketches = lines.select("serial", "node", "size", "sketch")
    return line_sketches.join(buckets.hint("merge"), "serial").drop("serial", "block")


def find_cross_component_pairs(
    lines: DataFrame, percent: int, limit: int
) -> Iterator[DataFrame]:
    """Yield, per pass, each `node` of a bucket with its higher `partners` from other components.

    `lines` holds materialized (component, node, size, sketch, buckets) rows. A sketch is replicated
    to each of its buckets, so materialize each pass and drop its shuffle before starting the next.

    A row's search may stop once it has `limit` partners. Its bucket then emits all its nodes, a few
    partners, and its bucket id as `unfinished`. The pairs of all other buckets are complete.
    """
    n_lines, n_rows = lines.selectExpr("count(*)", "nvl(sum(size(buckets)), 0)").first()
    # A row here is several times as wide as a key, and has many partners.
    min_shards = 5 * n_rows // simhash.SHARD_SIZE + 1
    n_passes = min(n_rows // (COPIES_PER_PASS * n_lines + 1) + 1, min_shards)
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(min_shards / n_passes), 4 * n_cores)
    input_cols = ["buckets", "component", "node", "size", "sketch"]

    def partition_rows(
        pass_index: int, buckets: pa.Array, *columns: pa.Array
    ) -> Iterator[tuple]:
        parents = ragged.parent_indices(ragged.list_sizes(buckets))
        buckets = buckets.flatten().to_numpy()
        quotients = buckets // n_passes
        selected = np.flatnonzero(buckets - quotients * n_passes == pass_index)
        shards, selected = texts.pack_by_destination(
            quotients[selected] % n_shards, selected
        )
        selected, offsets = ragged.unpack(selected, np.int64)
        int_cols = [column.to_numpy() for column in columns[:-1]]
        sketch = ragged.unpack(columns[-1], np.int64)[0].reshape(len(int_cols[0]), -1)
        rows = np.column_stack((np.zeros_like(int_cols[0]), *int_cols, sketch)).take(
            parents[selected], 0
        )
        rows[:, 0] = buckets[selected]
        yield np.zeros_like(shards), shards, ragged.pack(
            rows.ravel(), offsets * rows.shape[1]
        )

    def search_shard(_shard: int, packed: pa.Array) -> Iterator[tuple]:
        rows = ragged.unpack(packed, np.int64)[0].reshape(
            -1, len(input_cols) - 1 + SKETCH_SIZE // 16
        )
        (buckets, components, nodes, sizes), sketch = rows.T[:4].copy(), rows[
            :, 4:
        ].view(np.uint64)
        node_order = np.argsort(nodes)
        sorted_nodes = nodes[node_order]
        ranks = np.argsort(node_order)
        for a, b, unfinished in find_candidate_pairs(
            buckets, components, ranks, sizes, sketch, percent, limit
        ):
            order = np.argsort(a << 32 | b)
            starts, counts = ragged.groups(a[order])
            first_idx = order[starts]
            yield sorted_nodes[a[first_idx]], ragged.to_list_array(
                counts, sorted_nodes[b[order]]
            ), unfinished.take(first_idx)
            pending = np.flatnonzero(
                np.isin(buckets, unfinished.drop_null().unique().to_numpy())
            )
            yield nodes[pending], ragged.to_list_array(
                np.zeros_like(pending), nodes[:0].copy()
            ), buckets[pending]

    for pass_index in range(n_passes):
        sharded = batches.flat_map_rows(
            lines,
            partial(partition_rows, pass_index),
            input_cols,
            "shard bigint, rows binary",
            (),
        )
        schema = "node bigint, partners array<bigint>, unfinished bigint"
        yield batches.map_groups(
            sharded, search_shard, ["shard"], ["rows"], schema
        ).drop("shard")


def find_candidate_pairs(
    buckets: np.ndarray,
    components: np.ndarray,
    nodes: np.ndarray,
    sizes: np.ndarray,
    rows: np.ndarray,
    percent: int,
    limit: int,
) -> Iterator[tuple]:
    """Yield the candidate pairs of whole buckets as (a, b, unfinished). `rows` holds the sketches."""
    order = np.argsort(buckets)
    starts, counts = ragged.groups(buckets[order])
    ranks = ragged.parent_indices(counts) << 32
    order = order[np.argsort(ranks | sizes[order])]
    columns = [
        column.take(order, 0) for column in (buckets, components, nodes, sizes, rows)
    ]
    buckets, components, nodes, sizes, rows = columns
    max_lengths = (
        np.minimum(100 * sizes // percent, _ANY_SIZE) if percent else _ANY_SIZE
    )
    ends = np.searchsorted(ranks | sizes, ranks | max_lengths, "right")

    is_pending = np.repeat(counts >= min(LARGE_BUCKET, limit), counts)
    matches = [
        np.zeros((2, 0), np.int64),
        *_compare_with_following(components, sizes, rows, ends * ~is_pending),
    ]
    for start, count in zip(
        starts[counts >= LARGE_BUCKET], counts[counts >= LARGE_BUCKET]
    ):
        span = slice(start, start + count)
        pairs = _sweep_bucket(
            components[span],
            sizes[span],
            rows[span].T.copy(),
            ends[span] - start,
            limit,
        )
        if pairs is not None:
            matches.append(pairs + start)
            is_pending[span] = False
    endpoints = nodes[np.hstack(matches)]
    yield np.minimum(*endpoints), np.maximum(*endpoints), pa.nulls(
        endpoints.shape[1], pa.int64()
    )

    order = np.flatnonzero(is_pending)
    order = order[np.lexsort((nodes[order], components[order], buckets[order]))]
    buckets, components, nodes, sizes, rows = (
        column.take(order, 0) for column in columns
    )

    def are_candidates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        min_sizes = np.minimum(sizes[a], sizes[b])
        is_match = 100 * min_sizes >= percent * np.maximum(sizes[a], sizes[b])
        for batch in np.array_split(np.flatnonzero(is_match), 1 + len(a) // 20_000):
            left = rows.take(a[batch], 0)
            right = rows.take(b[batch], 0)
            is_match[batch] = sketches_match(left, right, min_sizes[batch])
        return is_match

    bucket_starts, ends = (
        np.repeat(*ragged.groups(*by)) for by in ([buckets], [buckets, components])
    )
    a, b, has_more = simhash.scan(are_candidates, bucket_starts, ends, limit)
    is_finished = ~np.isin(buckets, buckets[has_more])
    should_emit = is_finished[a]
    should_emit[np.unique(a, return_index=True)[1]] = True
    a, b = a[should_emit], b[should_emit]
    endpoints = nodes[a], nodes[b]
    yield np.minimum(*endpoints), np.maximum(*endpoints), pa.array(
        buckets[a], mask=is_finished[a]
    )


def _batch_by_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield indices in order of `sizes`, in small batches of similar size to limit padding."""
    order = np.argsort(sizes)
    for start, count in zip(
        *ragged.groups((4 * np.log2(sizes[order])).astype(np.int64))
    ):
        indices = order[start : start + count]
        yield from (
            indices[chunk]
            for chunk in ragged.chunk_slices(sizes[indices], _GRAMS_AT_ONCE)
        )


def _tag_ngrams(ngrams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Tag each row's first `sizes` n-grams by zone and occurrence, padding with copies of one."""
    positions = np.arange(ngrams.shape[1])
    sizes = sizes[:, None]
    zones = positions * (2**32 // (sizes // 3 + 32))
    is_padding = positions >= sizes
    zoned = ((ngrams + zones.view(np.uint64)) >> 32).astype(np.uint32)
    zoned[is_padding] = 2**32 - 1
    zoned.sort()
    flat = zoned.ravel()
    repeats = np.flatnonzero((flat[1:] == flat[:-1]) & ~is_padding.ravel()[1:]) + 1
    repeats = repeats[repeats // len(positions) * len(positions) != repeats]
    run_starts = np.maximum.accumulate(
        (repeats - 1) * (np.diff(repeats, prepend=-1) > 1)
    )
    tagged = zoned.astype(np.uint64) << 32
    tagged.ravel()[repeats] |= (repeats - run_starts).view(np.uint64)
    np.copyto(tagged, tagged[:, :1].copy(), where=is_padding)
    return tagged


def _min_hash_per_bin(ngrams: np.ndarray, n_bins: int) -> np.ndarray:
    """Rehash each row's n-grams into bins until none is empty. Earlier rounds take precedence."""
    empty = np.iinfo(np.uint64).max
    minhashes = np.full((len(ngrams), n_bins), empty, np.uint64)
    rows = np.arange(len(ngrams))
    round_index = 0
    while len(rows):
        row_offsets = np.repeat(rows * n_bins, ngrams.shape[1])
        # Extra rounds do not change the result, so only check for full rows when some are likely.
        for _ in range(
            math.ceil(n_bins * (1 if round_index else 4.5) / ngrams.shape[1])
        ):
            ngrams += round_index + 1
            ngrams = texts.mix64(ngrams)
            bins = ngrams.ravel().view(np.int64) & 0xFFFF
            hashes = ngrams.ravel() >> 16
            bins *= n_bins
            bins >>= 16
            bins += row_offsets
            hashes |= round_index << 48
            np.minimum.at(minhashes.ravel(), bins, hashes)
            round_index += 1
        has_empty_bin = minhashes[rows].max(axis=1) == empty
        ngrams = ngrams[has_empty_bin]
        rows = rows[has_empty_bin]
    return minhashes


def _compare_with_following(
    components: np.ndarray, sizes: np.ndarray, rows: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each row's cross-component matches among the later, no shorter rows before `ends`."""
    counts = np.maximum(ends - np.arange(1, len(ends) + 1), 0)
    for chunk in ragged.chunk_slices(counts, _PAIRS_AT_ONCE // rows.shape[1]):
        indices = np.arange(chunk.start, chunk.stop)
        a = np.repeat(indices, counts[chunk])
        b = ragged.ranges(indices + 1, counts[chunk])
        matches = np.flatnonzero(
            sketches_match(rows.take(a, 0), rows.take(b, 0), sizes[a])
        )
        matches = matches[components[a[matches]] != components[b[matches]]]
        yield np.stack((a[matches], b[matches]))


def _sweep_bucket(
    components: np.ndarray,
    sizes: np.ndarray,
    words: np.ndarray,
    ends: np.ndarray,
    limit: int,
) -> np.ndarray | None:
    """Return all matching cross-component index pairs in a bucket sorted by ascending `sizes`.

    Each column of `words` is one sketch. Return None for a bucket dominated by near-duplicates,
    which is cheaper to search by component with early stopping.
    """
    if 2 * np.count_nonzero(
        components == np.sort(components)[len(components) // 2]
    ) > len(components):
        return None
    start = 0
    n_matches = 0
    matches = []
    max_mismatches = _max_mismatches(sizes)
    while start < len(sizes):
        max_width = int(ends[start : start + 128][-1]) - start
        left = slice(start, start + min(_PAIRS_AT_ONCE // max_width + 1, 128))
        right = slice(start, ends[left][-1])
        is_match = (
            _count_mismatches(words[:, left, None], words[:, None, right])
            <= max_mismatches[left, None]
        )
        a, b = pairs = (
            np.array(np.divmod(np.flatnonzero(is_match), is_match.shape[1])) + start
        )
        matches.append(
            pairs[:, (a < b) & (b < ends[a]) & (components[a] != components[b])]
        )
        start = left.stop
        n_matches = n_matches + matches[-1].shape[1]
        if n_matches > limit * len(sizes):
            return None
    return np.hstack(matches)


def _has_shape(
    sizes: np.ndarray | Column, max_length: float, percent: int
) -> np.ndarray | Column:
    """Return whether lines of these `sizes` get keys of the shape that ends at `max_length`."""
    min_length = max((end for end, *_ in KEY_SHAPES if end < max_length), default=0) + 1
    return (sizes >= math.ceil(percent * min_length / 100)) & (sizes <= max_length)


def _count_lines_per_shape(
    lines: DataFrame, percent: int, shapes: KeyShapes
) -> list[int]:
    counts = (count_if(_has_shape(col("size"), shape[0], percent)) for shape in shapes)
    return list(lines.agg(*counts).first())


def _length_classes(sizes: np.ndarray) -> np.ndarray:
    return (np.searchsorted(_GRADE_STARTS, sizes, "right") - 1).astype(np.uint8)


def _has_similar_length_peer(
    buckets: np.ndarray, classes: np.ndarray, percent: int
) -> np.ndarray:
    """Flag lines that share a bucket with a line whose length class allows `percent` similarity."""
    max_lengths = np.append(_GRADE_STARTS[1:] - 1, np.inf)
    max_gaps = np.searchsorted(
        percent * _GRADE_STARTS, 100 * max_lengths, "right"
    ) - np.arange(1, 257)
    sort_keys = buckets.astype(np.int64) << 16 | classes
    order = np.argsort(sort_keys)
    matches = np.flatnonzero(np.diff(sort_keys[order]) <= max_gaps[classes[order[:-1]]])
    has_peer = np.zeros(len(sort_keys), bool)
    has_peer[order[matches]] = has_peer[order[matches + 1]] = True
    return has_peer


def _count_mismatches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing MinHashes between sketches whose words lie along the first axis."""
    halves = [left[word] ^ right[word] for word in (0, 1)]
    for word in range(2, len(left)):
        halves[word % 2] |= left[word] ^ right[word]
    return np.bitwise_count(halves[0]) + np.bitwise_count(halves[1])


def _max_mismatches(sizes: np.ndarray | int) -> np.ndarray:
    return (SKETCH_SIZE - np.minimum(sizes, MIN_AGREEING)).astype(np.uint8)


def _scale_width(width: int, percent: int) -> int:
    """Reduce `width` for `percent` below 80, so that as many n-grams stay intact as at 80."""
    return max(1, width * 20 // max(20, 100 - percent))
