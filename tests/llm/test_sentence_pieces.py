"""Test the round-based BPE tokenizer against the sentencepiece library."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.llm import merge_rounds, queries, sentence_pieces
from landloom.llm.tables import tokenizer_file
from tests.llm import samples
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(
        model_file=str(path), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model(path):
    return sentence_pieces.SentencePieceModel(path)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=200)
@given(st.lists(st.text() | st.text(" ▁\nabet=-."), min_size=1, max_size=6))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == list(
        map(packed, library.encode(texts))
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 31999)
            | st.sampled_from([0, 1, 2, 35, 172, 198, 229, 259, 28705])
        ),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_sentencepiece(model, library, id_lists):
    decoded = model.decode(pa.array([packed(ids) for ids in id_lists]))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("longest", [0, 512])
def test_round_and_heap_merges_match_sentencepiece(
    model, library, monkeypatch, longest
):
    monkeypatch.setattr(merge_rounds, "LONGEST_WORD", longest)
    texts = [" " * n + "x" for n in range(70)]
    texts += [
        samples.make_prose(1),
        "a" * 50_000,
        " " * 50_000,
        "".join(samples.words(2, 9000)),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == list(
        map(packed, library.encode(texts))
    )


def test_round_trip_matches_sentencepiece_on_edge_cases(documents, path, library):
    rows = samples.make_edge_case_rows()
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    encoded_df = sentence_pieces.encode(documents(rows), path)
    assert_same_rows(
        encoded_df.collect(), [(doc_id, packed(ids)) for doc_id, ids in expected]
    )
    assert_same_rows(
        sentence_pieces.decode(encoded_df, path).collect(),
        [(doc_id, library.decode(ids)) for doc_id, ids in expected],
    )


def test_handles_null_ids_and_empty_input(spark, documents, path):
    null_ids_df = spark.createDataFrame([(1, None)], "doc_id bigint, ids binary")
    assert_same_rows(sentence_pieces.decode(null_ids_df, path).collect(), [(1, "")])
    assert sentence_pieces.round_trip(documents([]), path).collect() == []


def test_query_returns_token_count_and_checksums_per_document(
    spark, sample_folder, library
):
    def build_expected_row(doc):
        ids = library.encode(doc["text"])
        payloads = packed(ids), library.decode(ids).encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    result_df = queries.sentence_piece_round_trip(spark, sample_folder)
    assert_same_rows(result_df.collect(), map(build_expected_row, docs))
