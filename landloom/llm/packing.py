"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into pieces according to the binary decomposition of its token count. Every
piece is a complete training sequence, so none crosses a document boundary or needs padding.
Sequences of equal length form a bucket, from which a trainer samples batches with a constant number
of tokens.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit, shiftright, xxhash64

from landloom import batches, runtime
from landloom.kernels import ragged
from landloom.llm import storage, texts
from landloom.llm.word_tokens import WordTokenizer

_CHUNK_BYTES = 4 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, max_length: int = 4096, eos_id: int = 2
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split the token ids into pieces, longest first.

    A piece has `doc_id`, `start`, `length`, `doc_tokens` and its `ids` as little-endian unsigned
    32-bit integers. A null or empty text produces one piece containing only the EOS token. A long
    text begins with as many pieces of `max_length` as fit. Duplicate rows and rows with a null id
    are split like any other.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer = texts.shared(docs, WordTokenizer(tokenizer_path))
    powers = max_length >> np.arange(max_length.bit_length())

    def split_batch(strings: pa.Array) -> Iterator[tuple]:
        for rows, chunk in texts.iter_chunks(strings, _CHUNK_BYTES):
            ids, doc_offsets = tokenizer.value.encode(chunk)
            ids = np.insert(ids, doc_offsets[1:], eos_id)
            n_tokens = np.diff(doc_offsets) + 1
            piece_counts = n_tokens[:, None] // powers
            piece_counts[:, 1:] &= 1
            lengths = np.repeat(np.tile(powers, len(rows)), piece_counts.ravel())
            parents = ragged.parent_indices(piece_counts.sum(axis=1))
            piece_offsets = ragged.offsets(lengths)
            starts = piece_offsets[:-1] - ragged.offsets(n_tokens)[parents]
            yield rows[parents], starts, lengths, n_tokens[parents], ragged.pack(
                ids, piece_offsets
            )

    schema = "start bigint, length bigint, doc_tokens bigint, ids binary"
    return batches.flat_map_rows(docs, split_batch, ["text"], schema, ["doc_id"])


def bucket_by_length(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Make each piece a sequence: add `sequence_id`, `offset` (0) and `bucket` (log2 length).

    Sequence ids are contiguous from 0 and assigned bucket by bucket, longest first. Within a bucket,
    sequences are shuffled by a hash seeded with `seed`, so ids do not depend on the partitioning and
    even one huge document is spread over all tasks. Identical pieces get consecutive ids.
    """
    spark = pieces.sparkSession
    shard_bits = (4 * runtime.get_num_partitions(spark)).bit_length()
    shuffle_key = xxhash64("doc_id", "start", lit(seed))
    sharded = storage.stored(pieces, "pieces").withColumn(
        "_lane", shiftright(shuffle_key, 64 - shard_bits)
    )

    # Collects at most one row per length and shard (`_lane`), regardless of the number of pieces.
    counts = sharded.groupBy("length", "_lane").count().collect()
    counts.sort(key=lambda row: (-row["length"], row["_lane"]))
    start_ids = itertools.accumulate((row["count"] for row in counts), initial=0)
    shard_offsets = spark.createDataFrame(
        pa.table(
            {
                "length": pa.array([row["length"] for row in counts], pa.int64()),
                "_lane": pa.array([row["_lane"] for row in counts], pa.int64()),
                "_first": pa.array(list(start_ids)[:-1], pa.int64()),
            }
        )
    )

    row_number = F.row_number().over(
        Window.partitionBy("length", "_lane").orderBy(shuffle_key, *pieces.columns)
    )
    return sharded.join(
        runtime.with_join_hint(shard_offsets, len(counts)), ["length", "_lane"]
    ).select(
        *pieces.columns,
        (col("_first") + row_number - 1).alias("sequence_id"),
        lit(0).cast("bigint").alias("offset"),
        bit_count(col("length") - 1).alias("bucket"),
    )
