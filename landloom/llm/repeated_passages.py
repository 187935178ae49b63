"""Remove passages that occur in an earlier document, using a count-min sketch as a prefilter.

A sketch of all windows grows with the corpus, so it is never collected or broadcast. Documents are
shuffled once into blocks of roughly equal size, and the sketch is sharded by window hash:

1. Each block sketches its own windows and sends a sparse partial sketch to each shard.
2. Each shard merges these and tells each block which of its windows have a count of two or more.
   A count-min sketch never undercounts, so no repeated window is missed.
3. A second pass shuffles only those candidates, with 128-bit fingerprints, for exact grouping.
4. Each block removes the windows that also occur in a document with a smaller id.

Blocks deduplicate locally before both exchanges, so even a passage found in a third of all
documents costs one entry per block. Each step is a pure function of its group and is safe to retry.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from landloom import batches, runtime
from landloom.kernels import ragged
from landloom.llm import texts
from landloom.llm.expressions import id_sort_key

# Block size scales with the corpus so that each block has about this much text per shard, which
# avoids shuffling one row per window. A task needs about 20 times its block size in memory.
BYTES_PER_ROW = 256
MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20

SKETCH_DEPTH = 3
# With this many counters per window in each row, about 1% of unique windows are false positives.
COUNTERS_PER_WINDOW = 4

_SKETCH_PARTS_SCHEMA = "shard bigint, codes binary, counts binary, block bigint"
_ESTIMATES_SCHEMA = "block bigint, shard bigint, is_repeated binary"
_CANDIDATES_SCHEMA = (
    "shard bigint, high binary, low binary, ids binary, starts binary, block bigint"
)
_REPEATS_SCHEMA = "block bigint, starts binary"
_REPORT_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, removed {texts.SPANS_TYPE}"
)


def find_repeats(
    docs: DataFrame, width: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_words`, `n_removed` and `removed`.

    A word is removed if it is covered by a `width`-word window that also occurs in a document with
    a smaller id. Windows are matched against the original input. `removed` lists zero-based,
    end-exclusive word index ranges. Whitespace before each remaining word is preserved.

    Texts with fewer than `width` words, including empty and null texts, are unchanged. Rows with
    the same id are not deduplicated against each other, so duplicate rows get identical results.
    Null ids sort last. The result does not depend on `block_bytes`.
    """
    deduplicated_df = _deduplicate_passages(
        docs.select("doc_id", "text"), width, block_bytes
    )
    return deduplicated_df.select(
        "rest.doc_id", "text", "n_words", "n_removed", "removed"
    )


def remove_repeats(
    docs: DataFrame, width: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Deduplicate `text` as in `find_repeats`, dropping rows that lose all their words."""
    deduplicated_df = _deduplicate_passages(docs, width, block_bytes).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduplicated_df.select(
        col("rest").withField("text", col("text")).alias("row")
    ).select("row.*")


def _deduplicate_passages(
    docs: DataFrame, width: int, block_bytes: int | None
) -> DataFrame:
    if width < 1:
        raise ValueError("a window has at least one word")
    batches.ship_package(docs.sparkSession)
    n_rows, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    total_bytes = (n_bytes or 0) + 16 * n_rows
    default_block_bytes = min(
        max(math.isqrt(total_bytes * BYTES_PER_ROW), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    n_blocks = max(
        total_bytes // (block_bytes or default_block_bytes) + 1,
        runtime.get_num_partitions(docs.sparkSession),
    )
    passes = _BlockPasses(width, n_shards=n_blocks)
    passthrough = struct("*").withField("text", lit(None).cast("string")).alias("rest")

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return runtime.repartition_for_compute(df, key).groupBy(key)

    def group_by_block() -> GroupedData:
        """Group documents by block. The plans are identical, so all passes reuse one shuffle."""
        block = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
        return repartition_and_group(
            docs.select(
                block.alias("block"), id_sort_key().alias("id"), "text", passthrough
            ),
            "block",
        )

    def cogroup_with_blocks(
        results_df: DataFrame, func: Callable, schema: str | StructType
    ) -> DataFrame:
        cogrouped = group_by_block().cogroup(repartition_and_group(results_df, "block"))
        return cogrouped.applyInArrow(
            lambda block, results: func(block, results), schema
        )

    sketches_df = group_by_block().applyInArrow(
        lambda block: passes.sketch(block), _SKETCH_PARTS_SCHEMA
    )
    estimates_df = repartition_and_group(sketches_df, "shard").applyInArrow(
        merge_sketches, _ESTIMATES_SCHEMA
    )
    candidates_df = cogroup_with_blocks(estimates_df, passes.select, _CANDIDATES_SCHEMA)
    repeats_df = repartition_and_group(candidates_df, "shard").applyInArrow(
        group_exactly, _REPEATS_SCHEMA
    )
    report_schema = StructType(
        [*docs.select(passthrough).schema, *StructType.fromDDL(_REPORT_SCHEMA)]
    )
    return cogroup_with_blocks(repeats_df, passes.cut, report_schema)


def estimate_counts(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a count-min sketch from `codes` and `counts`, and return each code's estimate."""
    n_counters = np.uint64(COUNTERS_PER_WINDOW * len(codes) + 1)
    estimates = np.full(len(codes), np.inf)
    for row in range(SKETCH_DEPTH):
        buckets = (texts.mix64(codes + np.uint64(row + 1 << 32)) % n_counters).view(
            np.int64
        )
        np.minimum(estimates, np.bincount(buckets, counts)[buckets], out=estimates)
    return estimates


def merge_sketches(parts: pa.Table) -> pa.Table:
    """Merge one shard's partial sketches and flag the possibly repeated entries in each."""
    codes, offsets = _unpack_column(parts, "codes", np.uint32)
    is_repeated = (
        estimate_counts(codes, _unpack_column(parts, "counts", np.uint8)[0]) >= 2
    )
    flags = ragged.pack(is_repeated.view(np.uint8), offsets).cast(pa.binary())
    return parts.select(["block", "shard"]).append_column("is_repeated", flags)


def group_exactly(suspects: pa.Table) -> pa.Table:
    """Return, per block, the windows that also occur in a document with a smaller id."""
    (high, offsets), (low, _) = _unpack_column(
        suspects, "high", np.uint64
    ), _unpack_column(suspects, "low", np.uint64)
    has_earlier = _has_earlier_occurrence(
        high, low, _unpack_column(suspects, "ids", np.int64)[0]
    )
    starts, start_offsets = _unpack_column(suspects, "starts", np.uint32)
    # A row without fingerprints lists duplicates already confirmed within their own block.
    is_repeat = np.repeat(np.diff(offsets) == 0, np.diff(start_offsets))
    is_repeat[~is_repeat] = has_earlier
    blocks = np.repeat(suspects["block"].to_numpy(), np.diff(start_offsets))
    return _build_packed_table(
        ("block", "starts"),
        texts.pack_by_destination(blocks[is_repeat], starts[is_repeat]),
    )


@dataclass(frozen=True)
class _BlockPasses:
    """The three passes over a block. All of them assign the same word indices."""

    width: int
    n_shards: int

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build the block's sparse sketch: the hash codes and their counts for each shard."""
        _, words = _sort_and_tokenize(block)
        hashes = texts.window_hashes(*words.hashes(), self.width)[self._starts(words)]
        entries = np.sort(self._entries(hashes))
        group_starts, counts = ragged.groups(entries)
        entries = entries[group_starts]
        counts = np.minimum(counts, 2).astype(np.uint8)
        columns = texts.pack_by_destination(
            entries >> 32, entries.astype(np.uint32), counts
        )
        return _with_block_id(
            block, _build_packed_table(("shard", "codes", "counts"), columns)
        )

    def select(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        """Select candidates: the block's first occurrences in full, later ones by position only."""
        block, words = _sort_and_tokenize(block)
        starts = self._starts(words)
        high, low = (
            texts.window_hashes(word_hashes, self.width)[starts]
            for word_hashes in words.hashes(2)
        )
        entries = self._entries(high)
        order = np.argsort(entries)
        flags, _ = _unpack_column(estimates.sort_by("shard"), "is_repeated", bool)
        candidates = np.sort(order[np.repeat(flags, ragged.groups(entries[order])[1])])

        high, low, starts = (
            high[candidates],
            low[candidates],
            starts[candidates].astype(np.uint32),
        )
        ids = np.repeat(block["id"].to_numpy(), words.per_text)[starts]
        has_earlier = _has_earlier_occurrence(high, low, ids)
        first_occurrences = [
            column[~has_earlier] for column in (high, low, ids, starts)
        ]
        names = "shard", "high", "low", "ids", "starts"
        unconfirmed = _build_packed_table(
            names,
            texts.pack_by_destination(
                first_occurrences[1] % np.uint64(self.n_shards), *first_occurrences
            ),
        )
        empty = pa.array([b""])
        block_shard = block["block"][:1].to_numpy() % self.n_shards
        duplicate_starts = pa.array([starts[has_earlier].tobytes()])
        confirmed = _build_packed_table(
            names, (block_shard, empty, empty, empty, duplicate_starts)
        )
        return _with_block_id(block, pa.concat_tables([unconfirmed, confirmed]))

    def cut(self, block: pa.Table, repeats: pa.Table) -> pa.Table:
        """Remove the words covered by repeated windows from the block's rows."""
        block, words = _sort_and_tokenize(block)
        starts = _unpack_column(repeats, "starts", np.uint32)[0].astype(np.int64)
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.width] -= 1
        removed_indices = np.flatnonzero(np.cumsum(coverage_deltas) > 0)

        word_offsets = ragged.offsets(words.per_text)
        rows = np.searchsorted(word_offsets, removed_indices, "right") - 1
        run_starts, run_lengths = ragged.groups(
            rows, removed_indices - np.arange(len(removed_indices))
        )
        span_starts = removed_indices[run_starts]
        span_ends = removed_indices[run_starts] + run_lengths
        span_rows = rows[run_starts]
        ranges = [
            pa.array(bounds - word_offsets[span_rows], pa.int32())
            for bounds in (span_starts, span_ends)
        ]
        removed_spans = pa.ListArray.from_arrays(
            np.searchsorted(span_rows, np.arange(len(block) + 1)).astype(np.int32),
            pa.StructArray.from_arrays(ranges, ["start", "end"]),
        )
        return pa.table(
            {
                "rest": block["rest"],
                "text": _remove_word_spans(
                    block["text"].combine_chunks(),
                    words,
                    span_rows,
                    span_starts,
                    span_ends,
                ),
                "n_words": words.per_text,
                "n_removed": np.bincount(rows, minlength=len(block)),
                "removed": removed_spans,
            }
        )

    def _starts(self, words: texts.Words) -> np.ndarray:
        windows_per_text = np.maximum(words.per_text - self.width + 1, 0)
        return ragged.ranges(ragged.offsets(words.per_text)[:-1], windows_per_text)

    def _entries(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each window's shard into the high 32 bits and its hash code into the low 32 bits."""
        return (hashes >> 32) % np.uint64(self.n_shards) << 32 | hashes & np.uint64(
            0xFFFFFFFF
        )


def _sort_and_tokenize(block: pa.Table) -> tuple[pa.Table, texts.Words]:
    block = block.sort_by([("id", "ascending"), ("text", "ascending")])
    return block, texts.Words.of(block["text"].combine_chunks().fill_null(""))


def _has_earlier_occurrence(
    high: np.ndarray, low: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose fingerprint also occurs with a smaller id."""
    order = np.lexsort((low, high))
    group_starts, sizes = ragged.groups(high[order], low[order])
    has_earlier = np.empty(len(ids), bool)
    has_earlier[order] = ids[order] > np.repeat(
        np.minimum.reduceat(ids[order], group_starts), sizes
    )
    return has_earlier


def _remove_word_spans(
    strings: pa.Array,
    words: texts.Words,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove word spans and the whitespace before them, or after them at the start of a text."""
    data, offsets = ragged.unpack(strings.fill_null(""))
    word_offsets = ragged.offsets(words.per_text)
    is_prefix = starts == word_offsets[rows]
    is_suffix = ends == word_offsets[rows + 1]
    next_word_starts = np.where(
        is_suffix, offsets[rows + 1], words.starts.take(ends, mode="clip")
    )
    byte_starts = np.where(is_prefix, offsets[rows], words.ends[starts - 1])
    byte_ends = np.where(is_prefix, next_word_starts, words.ends[ends - 1])

    boundaries = np.concatenate(
        ([0], np.column_stack((byte_starts, byte_ends)).ravel(), [len(data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    n_removed_bytes = np.bincount(rows, byte_ends - byte_starts, len(strings)).astype(
        np.int64
    )
    remaining = ragged.pack(
        data[keep_mask], offsets - ragged.offsets(n_removed_bytes)
    ).cast(strings.type)
    return pc.if_else(strings.is_valid(), remaining, None)


def _unpack_column(
    table: pa.Table, name: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    return ragged.unpack(table[name].combine_chunks(), dtype)


def _build_packed_table(names: tuple[str, ...], columns: tuple) -> pa.Table:
    destinations, *packed = columns
    return pa.table(
        [destinations, *(column.cast(pa.binary()) for column in packed)], names=names
    )


def _with_block_id(block: pa.Table, table: pa.Table) -> pa.Table:
    return table.append_column("block", pa.repeat(block["block"][0], len(table)))
