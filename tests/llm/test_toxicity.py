"""Test the CRF against brute force and the tagger on held-out rows. The insults are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from landloom.llm import chain_crf, queries, toxicity
from landloom.llm.span_tagger import Tokens
from tests.llm import samples

INSULTS = [
    f"{stem}{suffix}"
    for stem in ("grümp", "snarl")
    for suffix in ("er", "ish", "ing", "s")
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").selectExpr(
        "*", "1 AS text"
    )


@pytest.fixture(scope="module")
def tagger(spark, documents):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        words = samples.words(doc_id, 60)
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(60), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    docs_df = documents([*rows, *rows[:9], (300, None), (None, "nameless")])
    return toxicity.train(
        docs_df,
        make_labels_df(spark, [*labels, (300, 1), (1, None), (None, 1), (999, 0)]),
    )


def test_marginals_match_sum_over_all_tag_sequences():
    rng = np.random.default_rng(0)
    lengths = [1, 0, 2, 7, 8, 0]
    transition_weight = 1.7
    chains = [rng.normal(0, 3, length) for length in lengths]
    tag_probs, pair_probs, log_partition = [], [], 0
    for emissions in filter(len, chains):
        tags = np.array(list(itertools.product([0, 1], repeat=len(emissions))))
        pairs = tags * np.pad(tags[:, :-1], ((0, 0), (1, 0)))
        potentials = np.exp(tags @ emissions + transition_weight * pairs.sum(axis=1))
        tag_probs += list(potentials @ tags / potentials.sum())
        pair_probs += list(potentials @ pairs / potentials.sum())
        log_partition += np.log(potentials.sum())
    actual = chain_crf.forward_backward(
        np.concatenate(chains), transition_weight, np.array(lengths)
    )
    assert actual.marked == pytest.approx(
        tag_probs
    ) and actual.continued == pytest.approx(pair_probs)
    assert actual.log_partition.sum() == pytest.approx(log_partition)


def test_gradient_matches_finite_differences():
    tokens = Tokens.of(pa.array(["abc abcd abc", "", "xyz abc"]))
    chains = tokens.chains(feature_ids := np.setdiff1d(tokens.features, [0]))
    tags = np.array([0, 1, 1, 1, 0], bool)
    sample_weights = np.array([1.0, 5, 2])
    weights = np.random.default_rng(0).normal(size=len(feature_ids) + 2)
    loss, *gradient = chains.loss(weights, tags, sample_weights)
    perturbed_losses = [
        chains.loss(weights + 1e-6 * step, tags, sample_weights)[0]
        for step in np.eye(len(weights))
    ]
    assert (np.array(perturbed_losses) - loss) / 1e-6 == pytest.approx(
        gradient, abs=1e-4
    )


def test_span_offsets_match_toxic_words(documents, tagger):
    text = f"Zü 🙂 {samples.make_sentence('a')} GRÜMPER! {samples.make_sentence('b')}\nsnarlish snarls bace"
    (row,) = toxicity.score(documents([(1, text)]), tagger).collect()
    assert row.score > 0.9
    assert [text[start:end] for start, end in row.spans] == [
        "GRÜMPER!",
        "snarlish snarls",
    ]


def test_edge_cases_and_long_documents_are_flagged_only_if_toxic(documents, tagger):
    rows = [
        *samples.make_edge_case_rows(),
        (999, samples.make_prose("long", 1500) + " snarler"),
    ]
    scored = toxicity.score(documents(rows), tagger).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.score >= 0.3] == [999]
    assert toxicity.score(documents([]), tagger).collect() == []


def test_model_trained_on_empty_input_predicts_non_toxic(spark, documents):
    untrained_tagger = toxicity.train(documents([]), make_labels_df(spark, []))
    (row,) = toxicity.score(documents([(1, "snarler")]), untrained_tagger).collect()
    assert row.score < 0.3 and row.spans == []


def test_held_out_f1_score_on_sample_data(spark, sample_folder):
    labels_df = spark.read.parquet(f"{sample_folder}/labels.parquet")
    scored_df = queries.toxic_spans(spark, sample_folder)
    rows = scored_df.join(labels_df, "doc_id").filter("held_out").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) > 0.8
