"""Derive weak token labels from document labels using words and prefixes that indicate toxicity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from landloom import batches
from landloom.kernels import ragged
from landloom.llm import texts
from landloom.llm.span_tagger import Tokens

# A marker must be at least MIN_ENRICHMENT times as frequent in toxic documents as in clean ones,
# with a log-likelihood ratio of at least MIN_EVIDENCE against the hypothesis of equal frequency.
MIN_ENRICHMENT = 8
MIN_EVIDENCE = 9
MAX_CANDIDATES = 20_000

# A document's weight is multiplied by this factor for each selected marker it contains. Otherwise
# every rare word in a heavily duplicated toxic document would become a marker.
EXPLAINED_THRESHOLD = 0.7


def find_markers(sample_df: DataFrame) -> np.ndarray:
    """Greedily select toxicity markers from a bounded sample of (text, toxic) rows, best first."""
    features, expected_counts = _find_enriched_features(sample_df)

    def extract_feature_ids(strings: pa.Array) -> tuple:
        tokens = Tokens.of(strings)
        (rows, term_ids), chains = tokens.distinct_words(), tokens.chains(features)
        per_term = np.bincount(chains.holders, minlength=len(tokens.features))
        feature_ids = chains.slots[
            ragged.ranges(ragged.offsets(per_term)[term_ids], per_term[term_ids])
        ]
        return (
            ragged.to_list_array(
                np.bincount(rows, per_term[term_ids], len(strings)), feature_ids
            ),
        )

    doc_features = texts.map_texts(
        sample_df.filter("toxic"), extract_feature_ids, "slots array<int>", keep=()
    )
    doc_features = doc_features.toArrow()["slots"].combine_chunks()
    rows = ragged.parent_indices(ragged.list_sizes(doc_features))
    feature_ids = doc_features.flatten().to_numpy()

    markers = []
    doc_weights = np.ones(len(doc_features))
    while len(markers) < len(features):
        toxic_counts = np.bincount(feature_ids, doc_weights[rows], len(features))
        gains = toxic_counts - MIN_ENRICHMENT / 2 * expected_counts
        gains[markers] = 0
        if gains.max() < 1:
            break
        markers.append(gains.argmax())
        doc_weights[rows[feature_ids == markers[-1]]] *= EXPLAINED_THRESHOLD
    return features[markers]


def mark_spans(sample_df: DataFrame, markers: np.ndarray) -> DataFrame:
    """Add a `spans` column covering the marker words in toxic rows. Clean rows get an empty array.

    Toxic rows with no markers get null, because the location of the toxic content is unknown.
    """

    def find_spans(strings: pa.Array) -> tuple:
        tokens = Tokens.of(strings)
        return (tokens.spans(np.isin(tokens.kinds, tokens.chains(markers).holders)),)

    spans_df = texts.map_texts(
        sample_df, find_spans, f"spans {texts.SPANS_TYPE}", keep=sample_df.columns
    )
    spans_expr = "CASE WHEN NOT toxic THEN array() WHEN size(spans) > 0 THEN spans END"
    return spans_df.withColumn("spans", expr(spans_expr))


def _find_enriched_features(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return features enriched in toxic rows and their expected toxic counts at the clean rate."""

    def count_features(strings: pa.Array, labels: pa.Array) -> Iterator[tuple]:
        for rows, chunk in texts.iter_chunks(strings):
            tokens = Tokens.of(chunk)
            text_idx, term_ids = tokens.distinct_words()
            is_toxic = labels.to_numpy(zero_copy_only=False)[rows[text_idx]]
            features, inverse = np.unique(
                np.append(tokens.features, 0), return_inverse=True
            )
            totals = []
            for class_terms in (term_ids[is_toxic], term_ids[~is_toxic]):
                per_term = np.bincount(class_terms, minlength=len(tokens.features))
                weights = np.append(np.repeat(per_term, tokens.features.shape[1]), 0)
                # Feature 0 means "no feature", so it can be reused for the total word count.
                totals.append(
                    np.where(features, np.bincount(inverse, weights), len(class_terms))
                )
            yield np.zeros(len(features), np.int64), features, *totals

    output_schema = "feature bigint, toxic double, clean double"
    counts = (
        batches.flat_map_rows(
            sample_df, count_features, ["text", "toxic"], output_schema, keep=()
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic > 2 OR feature = 0")
        .toArrow()
        .sort_by("feature")
    )
    features, toxic_counts, clean_counts = (
        column.to_numpy() for column in counts.columns
    )
    class_ratio = (toxic_counts[features == 0].sum() + 1) / (
        clean_counts[features == 0].sum() + 1
    )
    expected_clean = (toxic_counts + clean_counts) / (1 + class_ratio)
    llr = sum(
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        for observed, expected in (
            (toxic_counts, expected_clean * class_ratio),
            (clean_counts, expected_clean),
        )
    )
    is_enriched = (toxic_counts >= MIN_ENRICHMENT * class_ratio * clean_counts) & (
        llr >= MIN_EVIDENCE
    )
    top_idx = np.argsort(-llr, kind="stable")
    top_idx = top_idx[is_enriched[top_idx]][:MAX_CANDIDATES]
    return features[top_idx], class_ratio * clean_counts[top_idx]
