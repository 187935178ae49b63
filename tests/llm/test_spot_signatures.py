"""Test SpotSigs signature extraction and matching against a Python reference."""

import itertools
import random
import re

import pytest
import regex
from pyspark.sql.functions import lit, substring

from landloom.llm import queries, spot_signatures
from landloom.llm.spot_signatures import SpotSigsConfig
from tests.llm import samples
from tests.support.compare import assert_same_rows


def signatures(text, config=SpotSigsConfig()):
    tokens = regex.findall(r"[\p{L}\p{N}\p{M}]+|[\n。]", "\n" + (text or "").lower())
    anchors = {"\n", "。", *config.anchors}
    signature_set = set()
    for pos, token in enumerate(tokens):
        if token in anchors:
            content = (
                tokens[i] for i in range(pos, len(tokens)) if tokens[i] not in anchors
            )
            span = config.distance * config.chain_length
            if chain := tuple(
                itertools.islice(content, config.distance - 1, span, config.distance)
            ):
                signature_set.add((token, *chain))
    return frozenset(signature_set or {(text or "").lower()})


@pytest.mark.parametrize(
    "spots",
    [SpotSigsConfig(), SpotSigsConfig(("a", "the"), distance=2, chain_length=3)],
)
def test_signature_counts_match_reference_on_edge_cases(documents, spots):
    rows = samples.make_edge_case_rows()
    fingerprints = spot_signatures.fingerprint(documents(rows), spots).collect()
    assert_same_rows(
        [(doc_id, len(hashes)) for doc_id, hashes in fingerprints],
        [(doc_id, len(signatures(text, spots))) for doc_id, text in rows],
    )


def test_similarity_ignores_case_and_prunes_by_size(spark):
    texts = (
        "The red fox ran to a tall tree.",
        "the RED fox, ran to a tall tree",
        "The red fox.",
    )
    a, b, c = (spot_signatures.signatures(lit(text)) for text in texts)
    similarity = spot_signatures.likeness
    scores_df = spark.range(1).select(
        similarity(a, b, 80), similarity(a, c), similarity(a, c, 80)
    )
    assert tuple(scores_df.first()) == (1.0, 0.5, None)


def test_compare_versions_returns_exact_jaccard_on_edge_cases(documents):
    rows = samples.make_edge_case_rows()
    versions = {"cut": substring("text", 1, 200), "nothing": lit(None).cast("string")}
    result_df = spot_signatures.compare_versions(
        documents(rows).withColumns(versions), list(versions)
    )

    def jaccard(a, b):
        return len(signatures(a) & signatures(b)) / len(signatures(a) | signatures(b))

    assert_same_rows(
        result_df.select("doc_id", "near_cut", "near_nothing").collect(),
        [
            (i, jaccard(text, text and text[:200]), jaccard(text, ""))
            for i, text in rows
        ],
    )
    assert result_df.filter(
        "(near_cut = 1) != (fingerprint = cut_fingerprint)"
    ).isEmpty()
    assert spot_signatures.compare_versions(
        documents([]).withColumns(versions), ["cut"]
    ).isEmpty()


@pytest.mark.parametrize("percent", [44, 80])
def test_match_finds_all_similar_class_pairs(documents, percent):
    assert_matches_brute_force(documents, percent)


def test_salted_joins_match_brute_force(documents, at_scale):
    assert_matches_brute_force(documents, 80)


def assert_matches_brute_force(documents, percent):
    rng = random.Random(0)
    words = samples.words("stream", 600)
    starts = [rng.randrange(400) for _ in range(150)]
    texts = [
        " ".join(words[start : start + rng.randrange(60, 200)]) for start in starts
    ]
    rows = list(
        enumerate(texts + [samples.make_prose("copied")] * 80 + samples.EDGE_CASE_TEXTS)
    )
    class_ids = {}
    for doc_id, text in rows:
        class_ids.setdefault(signatures(text), doc_id)
    expected = [
        (class_ids[a], class_ids[b], len(a & b) / len(a | b))
        for a, b in itertools.combinations(class_ids, 2)
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    members_df, links_df = spot_signatures.match(
        documents(rows + rows[:9] + [(None, texts[0])]), percent
    )
    assert_same_rows(
        members_df.collect(), [(i, class_ids[signatures(text)]) for i, text in rows]
    )
    assert_same_rows(links_df.collect(), expected)


def test_fingerprint_avoids_udfs_and_match_handles_empty_input(
    spark, documents, sample_folder
):
    result_df = spot_signatures.fingerprint(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
    )
    assert not re.search(
        "Python|Arrow|Exchange", str(result_df._jdf.queryExecution().executedPlan())
    )
    assert [df.collect() for df in spot_signatures.match(documents([]))] == [[], []]


def test_query_returns_one_row_per_document(spark, sample_folder):
    rows = queries.spot_signature_matches(spark, sample_folder).collect()
    assert len(rows) == spark.read.parquet(f"{sample_folder}/documents.parquet").count()
    assert any(row.n_links for row in rows) and any(
        row.class_id < row.doc_id for row in rows
    )
