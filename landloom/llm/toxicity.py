"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, `train` first derives
token labels from them. At each optimizer step, Spark sums the likelihood and its gradient over a
bounded sample. Scoring is a single pass over all documents, without a shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from landloom import batches, runtime
from landloom.llm import chain_crf, storage, texts, toxic_markers
from landloom.llm.expressions import null_to_empty
from landloom.llm.span_tagger import ChainBatch, SpanTagger, Tokens, sigmoid

# Per-class limits on the training sample, in bytes and in number of texts.
SAMPLE_BYTES = 8 << 20
SAMPLE_TEXTS = 20_000

# Precisions of the Gaussian priors on the CRF feature weights and the document classifier weights.
FEATURE_PRIOR = 0.3
SCORE_PRIOR = 0.3
OPTIMIZER_STEPS = 30

_ARRAYS = {name: np.int32 for name in ("sizes", "kinds", "holders", "slots")} | {
    "tags": np.bool_,
    "is_tagged": np.bool_,
    "toxic": np.bool_,
    "weight": np.float64,
}


def score(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` (0 to 1) and toxic `spans` in code points.

    Scoring uses only the text and never truncates it. A null or empty text has no spans and scores
    the same as a text with no toxic content. Duplicate rows and null ids are preserved.
    """
    broadcast_tagger = texts.shared(docs, tagger)
    return texts.map_texts(
        docs,
        lambda chunk: broadcast_tagger.value.tag(chunk),
        f"score double, spans {texts.SPANS_TYPE}",
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    sample_texts: int = SAMPLE_TEXTS,
) -> SpanTagger:
    """Train a tagger on a sample of the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Null labels and labels without a matching document are ignored. Examples are deduplicated by
    text and label. Without toxic examples, the tagger detects no spans.
    """
    with storage.scratch(docs.sparkSession, "toxicity") as materialize:
        sample = materialize(
            _stratified_sample(docs, labels, sample_bytes, sample_texts, materialize)
        )
        return fit(
            materialize(
                toxic_markers.mark_spans(sample, toxic_markers.find_markers(sample))
            )
        )


def fit(examples: DataFrame) -> SpanTagger:
    """Fit a tagger to a bounded DataFrame of `text`, toxic `spans`, `toxic` and `weight`.

    Rows with null spans are used only to calibrate the document score.
    """
    features = _collect_span_features(examples)
    with storage.scratch(examples.sparkSession, "chains") as materialize:
        chains = materialize(_encode_chains(examples, features))
        weights = _fit_crf(chains, len(features))

        def summarize(
            batch: ChainBatch, _tags, _is_tagged, toxic, weight
        ) -> np.ndarray:
            return np.column_stack(
                (toxic, weight, batch.summaries(batch.marginals(weights).marked))
            )

        rows = np.concatenate([[], *_map_and_collect(chains, summarize)]).reshape(-1, 6)
    return SpanTagger(
        features, weights, _fit_document_classifier(rows[:, 2:], rows[:, 0], rows[:, 1])
    )


def _stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_bytes: int,
    max_texts: int,
    materialize: storage.Materializer,
) -> DataFrame:
    """Sample the texts with the lowest hashes in each class, weighted by inverse sampling rate."""
    hashed_docs = docs.select("doc_id", null_to_empty("text").alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labelled = materialize(
        hashed_docs.select("doc_id", "draw", octet_length("text").alias("size"))
        .join(runtime.with_join_hint(valid_labels), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    sampled_rows = []
    for toxic, n_texts in labelled.groupBy("toxic").count().collect():
        eligible = labelled.filter((col("toxic") == toxic) & (col("size") <= max_bytes))
        candidates = eligible.orderBy("draw").take(max_texts)
        n_sampled = sum(
            total_bytes <= max_bytes
            for total_bytes in itertools.accumulate(row.size for row in candidates)
        )
        sampled_rows += [
            (row.draw, toxic, n_texts / n_sampled) for row in candidates[:n_sampled]
        ]
    sample_keys = docs.sparkSession.createDataFrame(
        sampled_rows, "draw bigint, toxic boolean, weight double"
    )
    sample = (
        hashed_docs.join(broadcast(sample_keys), "draw")
        .select("text", "toxic", "weight")
        .distinct()
    )
    return sample.repartition(
        min(docs.sparkSession.sparkContext.defaultParallelism, 16)
    )


def _collect_span_features(examples: DataFrame) -> np.ndarray:
    """Collect the distinct features that occur in toxic spans. Only these get a CRF weight."""

    def extract_features(strings: pa.Array, spans: pa.Array) -> Iterator[tuple]:
        for row_indices, chunk in texts.iter_chunks(strings):
            tokens = Tokens.of(chunk)
            features = np.unique(
                tokens.features[tokens.kinds[tokens.within(spans.take(row_indices))]]
            )
            yield np.zeros(len(features), np.int64), features

    with_spans = examples.filter("size(spans) > 0")
    features = batches.flat_map_rows(
        with_spans, extract_features, ["text", "spans"], "feature bigint", keep=()
    )
    return np.setdiff1d(features.toArrow()["feature"].to_numpy(), [0])


def _encode_chains(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode each chunk of examples as one row of arrays, to avoid retokenizing at every step."""

    def encode_chunks(strings: pa.Array, *labels: pa.Array) -> Iterator[tuple]:
        for row_indices, chunk in texts.iter_chunks(strings):
            tokens = Tokens.of(chunk)
            spans, toxic, weight = (column.take(row_indices) for column in labels)
            arrays = (
                *astuple(tokens.chains(features)),
                tokens.within(spans),
                spans.is_valid(),
            )
            typed_arrays = map(np.asarray, (*arrays, toxic, weight), _ARRAYS.values())
            yield batches.single_row_batch(
                0, *(array.tobytes() for array in typed_arrays)
            )

    schema = ", ".join(f"{name} binary" for name in _ARRAYS)
    return batches.flat_map_rows(
        examples, encode_chunks, ["text", "spans", "toxic", "weight"], schema, ()
    )


def _map_and_collect(
    chains: DataFrame, func: Callable[..., np.ndarray]
) -> list[np.ndarray]:
    """Apply `func` to each row from `_encode_chains` on the executors and collect the results."""

    def apply(*columns: pa.Array) -> Iterator[tuple]:
        for row in zip(*columns):
            arrays = [
                np.frombuffer(v.as_py(), dtype)
                for v, dtype in zip(row, _ARRAYS.values())
            ]
            yield batches.single_row_batch(
                0, func(ChainBatch(*arrays[:4]), *arrays[4:]).tobytes()
            )

    rows = batches.flat_map_rows(
        chains, apply, list(_ARRAYS), "numbers binary"
    ).collect()
    return [np.frombuffer(buffer) for (buffer,) in sorted(rows)]


def _fit_crf(chains: DataFrame, n_features: int) -> np.ndarray:
    prior = np.append(np.full(n_features, FEATURE_PRIOR), [0.01, 1])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_loss(
            batch: ChainBatch, tags, is_tagged, _toxic, weight
        ) -> np.ndarray:
            return batch.loss(weights, tags, weight * is_tagged)

        total = sum(_map_and_collect(chains, compute_loss), np.zeros(len(weights) + 1))
        return total[0] + prior @ (weights - initial) ** 2 / 2, total[1:] + prior * (
            weights - initial
        )

    def scaled_objective(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = objective(scaled_weights * scale)
        return value, gradient * scale

    # Precondition with the initial gradient. When almost no tokens are predicted toxic, it equals
    # each feature's count, which bounds that feature's curvature.
    initial = np.append(np.zeros(n_features), [-9, 0])
    scale = (np.abs(objective(initial)[1]) + 1) ** -0.5
    return (
        chain_crf.minimize(scaled_objective, initial / scale, OPTIMIZER_STEPS) * scale
    )


def _fit_document_classifier(
    summaries: np.ndarray, toxic: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to document labels, with a prior favouring the highest marginal."""
    prior_mean = np.array([-4.0, 6, 0, 0])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = summaries @ weights
        offset = weights - prior_mean
        losses = np.logaddexp(0, logits) - toxic * logits
        value = weight @ losses + SCORE_PRIOR * offset @ offset / 2
        return (
            value,
            (weight * (sigmoid(logits) - toxic)) @ summaries + SCORE_PRIOR * offset,
        )

    return chain_crf.minimize(objective, prior_mean, 100)
