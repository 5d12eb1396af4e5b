"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    RaggedArray,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    spaces = " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + spaces).encode(),
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each non-empty byte range to 64 bits, in 8-byte blocks. ``data`` must end with 8 bytes of padding."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = splitmix64_mix(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        tail_counts = (lengths[long_idx] - 1) // 8
        range_idx = np.repeat(long_idx, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            blocks[starts[range_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - byte_offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            splitmix64_mix(
                splitmix64_mix(tail_blocks) + byte_offsets.astype(np.uint64)
            ),
            lengths_to_offsets(tail_counts)[:-1],
        )
    return splitmix64_mix(hashes)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, dtype=np.uint64)
    for offset in range(size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return splitmix64_mix(ngram_hashes)


class WordSpans(NamedTuple):
    """The words of a text batch, as byte ranges of ``data``. ``offsets[i]`` indexes the first word of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        return RaggedArray(
            hash_ranges(self.data, self.starts, self.lengths), self.offsets
        )

    def shingles(self, size: int) -> RaggedArray:
        """Hash each text's shingles of ``size`` words. A shorter text yields one shingle, unless it has no words."""
        word_hashes = self.hashes()
        padded_lengths = np.where(
            word_hashes.lengths > 0, np.maximum(word_hashes.lengths, size), 0
        )
        padded_offsets = lengths_to_offsets(padded_lengths)
        padded_hashes = np.zeros(padded_offsets[-1], dtype=np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], word_hashes.lengths)] = (
            word_hashes.values
        )
        return RaggedArray(hash_ngrams(padded_hashes, size), padded_offsets).leading(
            np.maximum(padded_lengths - size + 1, 0)
        )


def _translate_and_pad(texts: pa.Array, table: bytes) -> RaggedArray:
    """Apply the translation table, adding one space before each text and eight after the last."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    prefixed = text_bytes(
        pc.binary_join_element_wise(empty, texts.cast(pa.large_binary()), space)
    )
    return RaggedArray(
        np.frombuffer(bytearray(prefixed.values).translate(table) + b" " * 8, np.uint8),
        prefixed.offsets,
    )


def _split_words(texts: RaggedArray) -> WordSpans:
    is_word_byte = texts.values != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    return WordSpans(
        texts.values,
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, texts.offsets),
    )


def tokenize_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase A-Z and split on ASCII whitespace."""
    return _split_words(_translate_and_pad(texts, _WHITESPACE_TABLE))


def tokenize_without_punctuation(texts: pa.Array) -> WordSpans:
    """Apply Unicode lowercasing and split on whitespace and ASCII, Latin-1, typographic or CJK punctuation."""
    normalized = _translate_and_pad(pc.utf8_lower(texts), _PUNCTUATION_TABLE)
    data = normalized.values
    two_byte_idx = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
    three_byte_idx = np.flatnonzero(data | 1 == 0xE3)
    three_byte_idx = three_byte_idx[
        data[three_byte_idx + 1] == 0x80
    ]  # U+2000 to U+203F and U+3000 to U+303F
    data[
        np.concatenate(
            [
                two_byte_idx,
                two_byte_idx + 1,
                three_byte_idx,
                three_byte_idx + 1,
                three_byte_idx + 2,
            ]
        )
    ] = SPACE
    return _split_words(normalized)
