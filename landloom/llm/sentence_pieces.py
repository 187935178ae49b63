"""SentencePiece BPE encoding and decoding using vectorized merge rounds, with no shuffle.

The sentencepiece package is only used to load the model. Token ids are packed into one binary value
per document as little-endian unsigned 32-bit integers, the format that training jobs memory-map.
"""

from __future__ import annotations

import itertools
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from landloom.kernels import ragged
from landloom.llm import texts
from landloom.llm.merge_rounds import MergeTable, merge_words

ID_TYPE = np.dtype("<u4")
SPACE_MARK = "▁"

# BPE runs once per distinct word in a chunk, so larger chunks save work.
_CHUNK_BYTES = 2 << 20
_UNDECODED = re.compile("[\udc80-\udcff]")
# Detects a model that normalizes text, adds no leading space, or is not BPE with byte fallback.
_PROBE_TEXT = "  Ｔｈｅ ﬁrst\tpieces,   unhesitatingly é 12345 \U000e0041 \n"


class SentencePieceModel:
    """Lookup tables for a BPE model with byte fallback and no text normalization."""

    def __init__(self, path: str | Path) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        self.size = len(processor)
        self.begin = processor.bos_id()
        self.end = processor.eos_id()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in range(self.size)
            if not any(check(i) for check in special_checks)
        }
        _, ranks = np.unique(
            [-processor.get_score(i) for i in range(self.size)], return_inverse=True
        )
        self.merges = MergeTable.of(
            {
                (vocab[piece[:split]], vocab[piece[split:]]): (ranks[i], i)
                for piece, i in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            }
        )
        char_pieces = sorted(
            (ord(piece), i) for piece, i in vocab.items() if len(piece) == 1
        )
        self.symbol_of = np.full(char_pieces[-1][0] + 2, -1, np.int32)
        self.symbol_of[[code_point for code_point, _ in char_pieces]] = [
            i for _, i in char_pieces
        ]
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        surfaces = {i: piece.encode() for piece, i in vocab.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self.surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(self.size)], pa.large_binary()
        )
        self.is_byte = np.isin(np.arange(self.size), self.byte_ids)
        self.is_piece = np.isin(np.arange(self.size), list(vocab.values()))

        ids, _ = ragged.unpack(self.encode(pa.array([_PROBE_TEXT])), ID_TYPE)
        if ids.tolist() != processor.encode(_PROBE_TEXT, add_bos=True, add_eos=True):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalization"
            )

    def encode(self, strings: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, including BOS and EOS."""
        unescaped = pc.replace_substring(strings, SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(unescaped, ""),
            unescaped,
            pc.binary_replace_slice(unescaped, 0, 0, " "),
        )
        data, offsets = ragged.unpack(prefixed)

        # No piece contains a space after a non-space, so merges never cross these boundaries.
        is_space = data == 0x20
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = ragged.pack(data, boundaries).dictionary_encode()

        symbols, sizes = merge_words(*self._letters(words.dictionary), self.merges)
        ids_per_word = ragged.pack(symbols.astype(ID_TYPE), ragged.offsets(sizes))
        ids, word_offsets = ragged.unpack(ids_per_word.take(words.indices), ID_TYPE)
        offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        bos_eos_ids = np.tile([self.begin, self.end], len(strings))
        ids_with_bos_eos = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        return ragged.pack(ids_with_bos_eos, offsets + 2 * np.arange(len(offsets)))

    def _letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each character to a symbol, using byte fallback for out-of-vocabulary characters."""
        data, offsets = ragged.unpack(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_lead_byte = data & 0xC0 != 0x80
        char_ids = self.symbol_of.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        is_symbol = is_lead_byte | (char_ids < 0)
        symbols = np.where(char_ids < 0, self.byte_ids[data], char_ids)[is_symbol]
        return symbols, np.diff(ragged.offsets(is_symbol)[offsets])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each list of packed token ids to text. Each invalid UTF-8 byte becomes U+FFFD."""
        ids, offsets = ragged.unpack(packed_ids, ID_TYPE)
        data, token_offsets = ragged.unpack(self.surfaces.take(ids))
        raw_texts = ragged.pack(data, token_offsets[offsets]).to_numpy(
            zero_copy_only=False
        )
        first_nonempty = (
            np.searchsorted(token_offsets, token_offsets[offsets[:-1]], "right") - 1
        )

        # A token with no text ends a run of byte tokens, even in the middle of a character.
        is_empty = token_offsets[1:] == token_offsets[:-1]
        run_breaks = np.flatnonzero(is_empty[:-1] & self.is_byte[ids[1:]])
        rows_with_breaks = set(np.searchsorted(offsets, run_breaks, "right") - 1)

        decoded = []
        for row, raw in enumerate(raw_texts):
            text = raw.decode(errors="replace")
            if row in rows_with_breaks or "�" in text:
                text = self._decode_by_runs(ids[offsets[row] : offsets[row + 1]])
            has_dummy_prefix = (
                text.startswith(" ") and self.is_piece[ids[first_nonempty[row]]]
            )
            decoded.append(text[1:] if has_dummy_prefix else text)
        return pa.array(decoded, pa.large_string())

    def _decode_by_runs(self, ids: np.ndarray) -> str:
        runs = itertools.groupby(self.surfaces.take(ids).to_pylist(), bool)
        text = "".join(
            b"".join(run).decode(errors="surrogateescape") for _, run in runs
        )
        return _UNDECODED.sub("�", text)


def encode(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Return each row's `doc_id` and packed token `ids`, matching the sentencepiece library.

    Null or empty text encodes to just BOS and EOS. Texts are never truncated. Rows are processed
    independently: duplicate rows and null ids are preserved, and empty input gives empty output.
    """
    model = texts.shared(docs, SentencePieceModel(model_path))
    return texts.map_texts(
        docs,
        lambda chunk: (model.value.encode(chunk),),
        "ids binary",
        budget=_CHUNK_BYTES,
    )


def decode(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's packed `ids` and return `doc_id` and `text`. Null `ids` give empty text."""
    model = texts.shared(encoded_df, SentencePieceModel(model_path))
    return texts.map_texts(
        encoded_df, lambda chunk: (model.value.decode(chunk),), "text string", "ids"
    )


def round_trip(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `ids` and the `decoded` text."""
    model = texts.shared(docs, SentencePieceModel(model_path))

    def encode_and_decode(chunk: pa.Array) -> tuple:
        ids = model.value.encode(chunk)
        return ids, model.value.decode(ids)

    return texts.map_texts(
        docs, encode_and_decode, "ids binary, decoded string", budget=_CHUNK_BYTES
    )
