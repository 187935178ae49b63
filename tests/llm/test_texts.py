"""Test batched word hashing against a Python reference."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from landloom.llm.texts import Words
from tests.llm import samples


def mix_hash(value):
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def word_hash(word, lane=0):
    if len(word) > 16:
        return int.from_bytes(xxhash.xxh3_128_digest(word)[8 * lane :][:8], "little")
    digest = mix_hash(
        int.from_bytes(word[:8], "little") ^ mix_hash(len(word) + 256 * lane)
    )
    return (
        mix_hash(digest ^ int.from_bytes(word[-8:], "little"))
        if len(word) > 8
        else digest
    )


@given(st.lists(st.text("abcdefgé漢\0 ", max_size=80), max_size=5))
def test_batched_hashes_match_per_word_reference(lines):
    words = [word.encode() for line in lines for word in samples.WORD.findall(line)]
    for lane, hashes in enumerate(Words.of(pa.array(lines, pa.string())).hashes(2)):
        assert hashes.tolist() == [word_hash(word, lane) for word in words]


def test_hash_depends_on_every_byte_and_word_length():
    words = {
        pad_char * prefix_len + char + pad_char * suffix_len
        for pad_char in "a\0"
        for char in "ab\0\1"
        for prefix_len in range(24)
        for suffix_len in range(24)
    }
    hashes = np.concatenate(Words.of(pa.array(sorted(words))).hashes(2))
    assert len(np.unique(hashes)) == 2 * len(words)
    assert all(0.47 < (hashes >> bit & 1).mean() < 0.53 for bit in range(64))
