"""Test repeated passage removal against a brute-force index of all word n-grams."""

import random

import numpy as np
import pytest

from landloom.llm import repeated_passages
from tests.llm import samples
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.support.compare import assert_same_rows


def brute_force_deduplicate(rows, width):
    def get_ngrams(words):
        return [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]

    ranked = [
        (2**63 if i is None else i, i, samples.WORD.findall(text or ""))
        for i, text in rows
    ]
    first_rank = {}
    for rank, _, words in sorted(ranked, key=lambda row: row[0]):
        for ngram in get_ngrams(words):
            first_rank.setdefault(ngram, rank)
    for rank, doc_id, words in ranked:
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(words))
            if first_rank[ngram] < rank
        ]
        removed = {pos + offset for pos in starts for offset in range(width)}
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        yield doc_id, remaining_words, len(words), len(removed), sorted(removed)


def found(docs_df, width, **options):
    for row in repeated_passages.find_repeats(docs_df, width, **options).collect():
        removed = [pos for start, end in row.removed for pos in range(start, end)]
        yield row.doc_id, samples.WORD.findall(
            row.text or ""
        ), row.n_words, row.n_removed, removed


@pytest.mark.parametrize("width, block_bytes", [(1, 1 << 20), (5, 1 << 20), (7, 200)])
def test_matches_brute_force_on_small_vocabulary(documents, width, block_bytes):
    rng = random.Random(width)
    rows = [
        (rng.randrange(-50, 50), " ".join(rng.choices("abc", k=rng.randrange(40))))
        for _ in range(120)
    ]
    actual = found(documents(rows), width, block_bytes=block_bytes)
    assert_same_rows(actual, brute_force_deduplicate(rows, width))


def test_matches_brute_force_on_edge_cases_and_frequent_passage(documents):
    passage = samples.words("passage", 60)
    rows = samples.make_edge_case_rows() + [
        (300, "echo " * 5000),
        (301, "echo " * 49),
        (302, "echo " * 50),
    ]
    for doc_id in range(400, 490):
        shared = passage[: [0, 49, 60][doc_id % 3]]
        rows.append((doc_id, " ".join([f"open{doc_id}", *shared, f"close{doc_id}"])))
    assert_same_rows(found(documents(rows), 50), brute_force_deduplicate(rows, 50))


def test_removal_preserves_layout_and_columns_and_drops_emptied_rows(documents):
    texts = ["a b c", "x\ta b c\n\ny ", " a b  c\nz", "w\na b c\n", "a b c", "", None]
    docs_df = documents(enumerate(texts))
    deduped_df = repeated_passages.remove_repeats(docs_df, 3)
    expected = {0: "a b c", 1: "x\n\ny ", 2: "z", 3: "w\n", 5: "", 6: None}
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.collect(), [(*row, *CONFLICTING_COLUMNS) for row in expected.items()]
    )


def test_removal_handles_empty_input(documents):
    assert repeated_passages.remove_repeats(documents([])).collect() == []


def test_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(0).integers(0, 2**32, 50_000).astype(np.uint32)
    hashes = np.concatenate((hashes, hashes[:500], hashes[:100]))
    _, inverse, exact_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    estimates = repeated_passages.estimate_counts(
        hashes, np.ones(len(hashes), np.uint8)
    )
    assert (estimates >= exact_counts[inverse]).all()
    assert (estimates > exact_counts[inverse]).mean() < 0.02


def test_texts_are_shuffled_once(spark, sample_folder):
    result_df = repeated_passages.find_repeats(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
    )
    result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("ReusedExchange") == 2
