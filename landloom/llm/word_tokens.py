"""Tokenization with a `tokenizers` file, caching the token ids of each distinct word."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from landloom.kernels import ragged
from landloom.llm import texts

ID_TYPE = np.dtype("<u4")

# About 60 MB per Python worker. Frequent words tend to appear before the cache fills up.
WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 2_000
_PROBE_TEXT = " It's\tone  test,\r\n\x0b\x0ć of 12 WORDS. So.,to.speak... it's, e.g.5"


class WordTokenizer:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A tokenizer that drops whitespace and splits letters from punctuation encodes each word
    independently, so its ids can be cached per word. Other tokenizers encode the full texts.
    """

    def __init__(self, path: str | Path) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._is_wordwise = self._word_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._ids(_PROBE_TEXT)

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets of each text."""
        if self._is_wordwise:
            return self._word_by_word(strings)
        packed = [
            np.array(self._ids(text), ID_TYPE).tobytes() for text in strings.to_pylist()
        ]
        return ragged.unpack(pa.array(packed, pa.large_binary()), ID_TYPE)

    def _word_by_word(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, _ = ragged.unpack(strings)
        punct_offsets = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        follows_letter = (data[punct_offsets - 1] >= ord("a")) & (
            data[punct_offsets - 1] <= ord("z")
        )
        words = texts.Words.of(strings, punct_offsets[follows_letter])
        dict_encoded = words.values.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = np.fromiter(
            map(self._known.get, unique_words), object, len(unique_words)
        )
        cache_misses = np.flatnonzero(np.equal(packed, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            packed[batch_indices] = self._encode_words(unique_words[batch_indices])
            if len(self._known) < WORD_CACHE_SIZE:
                self._known.update(
                    zip(unique_words[batch_indices], packed[batch_indices])
                )
        ids, offsets = ragged.unpack(
            pa.array(packed, pa.large_binary()).take(dict_encoded.indices), ID_TYPE
        )
        return ids, offsets[ragged.offsets(words.per_text)]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        encoding = self._tokenizer.encode(
            [word.decode() for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return ragged.pack(np.array(encoding.ids, ID_TYPE), offsets).to_numpy(
            zero_copy_only=False
        )
