"""Tests for power-of-two sequence packing against the reference tokenizer."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landloom.llm import packing, queries
from landloom.llm.tables import tokenizer_file
from landloom.llm.word_tokens import WordTokenizer
from tests.llm import samples
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request):
    tokenizer_path = tokenizer_file(request.param)
    return WordTokenizer(tokenizer_path), Tokenizer.from_file(str(tokenizer_path))


def expected_pieces(rows, tokenizer_path, max_length=4096):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            chunk = np.array(token_ids[start : start + length], "<u4").tobytes()
            yield doc_id, start, length, len(token_ids), chunk
            start += length


@settings(max_examples=500)
@given(st.lists(st.text() | st.text(" \n ́'sSJ\u030cΣé1.,"), min_size=1, max_size=5))
def test_cached_word_encoding_matches_reference_tokenizer(tokenizers, texts):
    token_ids, offsets = tokenizers[0].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        tokenizers[1].encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("max_length", [16, 4096])
def test_each_token_belongs_to_exactly_one_chunk(documents, path, max_length):
    rows = samples.make_edge_case_rows()
    chunks = packing.tokenize_and_split(documents(rows), path, max_length)
    assert_same_rows(chunks.collect(), expected_pieces(rows, path, max_length))


def test_sequence_ids_are_contiguous_and_independent_of_partitioning(documents, path):
    def collect_sequences(partitions):
        chunks = packing.tokenize_and_split(
            documents(samples.make_edge_case_rows(), partitions), path, 256
        )
        return sorted(
            packing.bucket_by_length(chunks).collect(), key=lambda row: row.sequence_id
        )

    rows = collect_sequences(1)
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert [row.length for row in rows] == sorted(
        (2**row.bucket for row in rows), reverse=True
    )
    assert {row.offset for row in rows} == {0}
    assert collect_sequences(4) == rows


def test_empty_input_yields_no_sequences(documents, path):
    assert (
        packing.bucket_by_length(
            packing.tokenize_and_split(documents([]), path)
        ).collect()
        == []
    )


def test_rejects_non_power_of_two_max_length(documents, path):
    with pytest.raises(ValueError, match="power of two"):
        packing.tokenize_and_split(documents([]), path, 3000)


def test_query_returns_checksum_for_each_chunk(spark, sample_folder, path):
    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    chunks = expected_pieces([(doc["doc_id"], doc["text"]) for doc in docs], path)
    result = queries.power_of_two_packing(spark, sample_folder)
    assert_same_rows(
        result.select("doc_id", "start", "length", "doc_tokens", "ids_crc32").collect(),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
