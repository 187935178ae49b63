"""Tests for LSH Forest near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from landloom.kernels import ragged
from landloom.llm import minhash, near_duplicates
from landloom.llm.minhash import Forest
from tests.llm import samples
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.support.compare import assert_same_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = samples.WORD.findall((text or "").translate(LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    group_ids = samples.label_connected_components(shingle_sets, edges)
    return [
        (i, len(shingle_sets[i]), group_ids[i], group_ids[i] == i, 1)
        for i in shingle_sets
    ]


def crowd():
    """Build a corpus with dense clusters of near-duplicates.

    Includes copies near the similarity threshold, a chain of overlapping documents, and documents
    that share one passage.
    """
    rng, base_words, docs = random.Random(0), samples.words("base", 120), []
    for copy_no in range(250):
        edited = list(base_words)
        for edit_no in range(rng.randrange(1, 6)):
            edited[rng.randrange(120)] = f"edit{rng.choice([edit_no, copy_no])}"
        docs.append(edited)
    chain_words = samples.words("stream", 400)
    docs += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    docs += [samples.words("quoted", 80) + samples.words(n, 5 + n) for n in range(60)]
    docs = [" ".join(words) for words in docs] + [samples.make_prose("copied")] * 170
    docs += 2 * samples.EDGE_CASE_TEXTS + ["ÉCOLE", "école", "ECOLE", "ecole"]
    return list(zip(rng.sample(range(-1000, 1000), len(docs)), docs))


@pytest.mark.parametrize("forest", [Forest(), Forest(max_depth=5, leaf_size=1)])
def test_dense_clusters_match_brute_force(documents, forest):
    rows = crowd()
    groups = near_duplicates.find_duplicate_groups(documents(rows), 4, forest=forest)
    assert_same_rows(groups.collect(), brute_force_near_duplicates(rows, 4))


def test_salted_joins_match_brute_force(documents, at_scale):
    rows = crowd()
    groups = near_duplicates.find_duplicate_groups(documents(rows), 4)
    assert_same_rows(groups.collect(), brute_force_near_duplicates(rows, 4))


def test_keeps_one_row_per_group_and_preserves_columns(documents):
    rows = [
        *samples.make_edge_case_rows(),
        (500, samples.make_prose("long", 1500) + " and more"),
    ]
    expected = set(rows) - {rows[-1], (2**62, samples.make_prose("same"))}
    result = near_duplicates.drop_near_duplicates(documents(rows))
    assert_same_rows(
        result.collect(), [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_handles_empty_input(documents):
    assert near_duplicates.drop_near_duplicates(documents([])).collect() == []


def test_signature_agreement_estimates_jaccard_similarity():
    texts = []
    for seed in range(200):
        words = [f"w{seed}.{n}" for n in range(100)]
        texts += [" ".join(words[:90]), " ".join(words[10:])]
    signatures = Forest().signatures(*minhash.shingle_sets(pa.array(texts), 1))
    signature_pairs = ragged.unpack(signatures)[0].reshape(200, 2, -1)
    agreement = (signature_pairs[:, 0] == signature_pairs[:, 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01) and agreement.std() < 0.04


def test_splits_region_until_leaves_fit_leaf_size():
    paths = [
        b"\0AAA",
        b"\0BAA",
        b"\0BAB",
        b"\0BBA",
        b"\0BBB",
        b"\0CAA",
        b"\0CBB",
        b"\0DAA",
    ]
    forest = Forest(trees=3, min_depth=1, max_depth=3, leaf_size=2)
    ((_, nodes, candidates, regions),) = forest.neighbours(
        pa.array(paths), pa.array(np.arange(8))
    )
    assert dict(zip(nodes, candidates.to_pylist())) == {
        0: [],
        1: [2],
        2: [3],
        3: [4],
        4: [],
        5: [6],
        7: [],
    }
    assert regions.is_valid().to_pylist() == [True] * 5 + [False, True]
