"""Toxic span tagging with a linear-chain CRF: token features, the model and batch inference."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landloom.kernels import ragged
from landloom.llm import chain_crf, texts

# Byte lengths of the word prefixes used as features, so that inflected forms share weights.
STEM_BYTES = range(3, 11)

# Marginals up to this value are ignored as noise, which would accumulate over a long clean text.
BACKGROUND = 0.01

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts.

    `kinds` maps each token to a term id, shared by tokens that are equal after normalisation.
    `features` has one row of feature hashes per term, with 0 for a missing feature.
    """

    strings: pa.Array
    words: texts.Words
    kinds: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Tokens:
        words = texts.Words.of(strings)
        encoded = words.values.dictionary_encode()
        lowered = pc.utf8_lower(encoded.dictionary.view(pa.large_string()))
        terms = (
            pc.utf8_trim(lowered, _PUNCTUATION)
            .view(pa.large_binary())
            .dictionary_encode()
        )
        data, offsets = ragged.unpack(terms.dictionary)
        data = np.append(data, np.zeros(STEM_BYTES[-1], np.uint8))
        sizes = np.diff(offsets)

        prefix_hashes = np.zeros(len(sizes), np.uint64)
        features = [texts.digests(terms.dictionary)[:, 0]]
        for length in range(1, STEM_BYTES.stop):
            prefix_hashes = texts.mix64(
                prefix_hashes + data[offsets[:-1] + length - 1] + 1
            )
            if length in STEM_BYTES:
                features.append(prefix_hashes * (sizes >= length))
        term_ids = terms.indices.to_numpy()[encoded.indices.to_numpy()]
        return cls(strings, words, term_ids, np.column_stack(features).view(np.int64))

    def chains(self, feature_vocab: np.ndarray) -> ChainBatch:
        """Build the CRF input, encoding features as `feature_vocab` indices and dropping others."""
        feature_ids = pc.index_in(
            self.features.ravel(), pa.array(feature_vocab, pa.int64())
        )
        term_ids = (
            pc.indices_nonzero(feature_ids.is_valid()).to_numpy()
            // self.features.shape[1]
        )
        arrays = (
            self.words.per_text,
            self.kinds,
            term_ids,
            feature_ids.drop_null().to_numpy(),
        )
        return ChainBatch(*(array.astype(np.int32) for array in arrays))

    def distinct_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term id) pairs as two arrays."""
        pairs = np.sort(ragged.parent_indices(self.words.per_text) << 32 | self.kinds)
        return np.divmod(pairs[ragged.groups(pairs)[0]], 1 << 32)

    def spans(self, is_tagged: np.ndarray) -> pa.Array:
        """Return the `start` and `end` code point offsets of each text's runs of tagged tokens."""
        tagged = np.flatnonzero(is_tagged)
        rows = np.searchsorted(ragged.offsets(self.words.per_text), tagged, "right") - 1
        runs, sizes = ragged.groups(rows, tagged - np.arange(len(tagged)))
        bounds = (
            self.words.starts[tagged[runs]],
            self.words.ends[tagged[runs] + sizes - 1],
        )
        text_offsets, *bounds = self._in_code_points(*bounds)
        ranges = [
            pa.array(bound - text_offsets[rows[runs]], pa.int32()) for bound in bounds
        ]
        per_text = np.bincount(rows[runs], minlength=len(self.strings))
        return ragged.to_list_array(
            per_text, pa.StructArray.from_arrays(ranges, ["start", "end"])
        )

    def within(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the tokens that overlap any of their text's `spans`."""
        text_offsets, starts, ends = self._in_code_points(
            self.words.starts, self.words.ends
        )
        rows = pc.list_parent_indices(spans).to_numpy()
        flat_spans = spans.flatten()
        span_starts, span_ends = (
            np.minimum(
                text_offsets[rows] + flat_spans.field(name).to_numpy(),
                text_offsets[rows + 1],
            )
            for name in ("start", "end")
        )
        depth_deltas = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth_deltas, np.searchsorted(ends, span_starts, "right"), 1)
        np.add.at(depth_deltas, np.searchsorted(starts, span_ends), -1)
        return np.cumsum(depth_deltas[:-1]) > 0

    def _in_code_points(self, *byte_offsets: np.ndarray) -> list[np.ndarray]:
        """Return the text offsets followed by `byte_offsets`, all converted to code points."""
        data, text_offsets = ragged.unpack(self.strings)
        continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
        return [
            offsets - np.searchsorted(continuation_idx, offsets)
            for offsets in (text_offsets, *byte_offsets)
        ]


@dataclass(frozen=True)
class ChainBatch:
    """CRF input for a batch: the token count per text (`sizes`) and term id per token (`kinds`).

    Features are sparse: term `holders[i]` has the feature whose weight is at index `slots[i]`.
    """

    sizes: np.ndarray
    kinds: np.ndarray
    holders: np.ndarray
    slots: np.ndarray

    def marginals(self, weights: np.ndarray) -> chain_crf.Marginals:
        """Compute marginals. `weights` has one per feature, then the bias and transition weight."""
        term_scores = np.bincount(
            self.holders, weights[self.slots], self.kinds.max(initial=0) + 1
        )
        return chain_crf.forward_backward(
            term_scores[self.kinds] + weights[-2], weights[-1], self.sizes
        )

    def loss(
        self, weights: np.ndarray, tags: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return the negative log-likelihood of `tags`, weighted per text, then its gradient."""
        marginals = self.marginals(weights)
        token_weights = np.repeat(sample_weights, self.sizes)
        continues_span = np.append(tags, False) & np.append(False, tags)
        continues_span[ragged.offsets(self.sizes)] = False

        def count_features(tagged: np.ndarray, continued: np.ndarray) -> np.ndarray:
            per_term = np.bincount(self.kinds, token_weights * tagged)
            per_feature = np.bincount(
                self.slots, per_term[self.holders], len(weights) - 2
            )
            return np.append(
                per_feature, [per_term.sum(), (token_weights * continued).sum()]
            )

        observed = count_features(tags, continues_span[:-1])
        nll = (token_weights * marginals.log_partition).sum() - observed @ weights
        return np.append(
            nll, count_features(marginals.marked, marginals.continued) - observed
        )

    def summaries(self, token_probs: np.ndarray) -> np.ndarray:
        """Return per-text features: an intercept and the scaled max, sum and mean of marginals."""
        above_noise = np.flatnonzero(token_probs > BACKGROUND)
        rows = np.searchsorted(ragged.offsets(self.sizes), above_noise, "right") - 1
        prob_sums = np.bincount(rows, token_probs[above_noise], len(self.sizes))
        max_probs = np.zeros(len(self.sizes))
        np.maximum.at(max_probs, rows, token_probs[above_noise])
        density = np.log1p(100 * prob_sums / np.maximum(self.sizes, 1))
        return np.column_stack(
            (np.ones(len(self.sizes)), np.sqrt(max_probs), np.log1p(prob_sums), density)
        )


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF over the `features` vocabulary, with logistic weights for scoring each text."""

    features: np.ndarray
    weights: np.ndarray
    score_weights: np.ndarray

    def tag(self, strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's toxicity probability and spans of tokens with marginals above 0.5."""
        tokens = Tokens.of(strings)
        chains = tokens.chains(self.features)
        token_probs = chains.marginals(self.weights).marked
        logits = (chains.summaries(token_probs) * self.score_weights).sum(axis=1)
        return sigmoid(logits), tokens.spans(token_probs > 0.5)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
