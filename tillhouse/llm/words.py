"""Vectorized tokenization of UTF-8 text into 64-bit word hashes.

An alphabet is a lookup table that marks word bytes; a word is a maximal run of them. All bytes of a
non-ASCII character are classified the same way, so multi-byte characters are never split.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    from_binary,
    ranges,
    splitmix64_mix,
)

NOT_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))

# The mask at index n keeps the first n bytes of a little-endian 64-bit integer.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def count_words(texts: pa.Array, alphabet: bytes = NOT_WHITESPACE) -> np.ndarray:
    """Return the number of words in each text."""
    return _find_word_spans(texts, alphabet)[1].sizes


def hash_words(texts: pa.Array, alphabet: bytes = NOT_WHITESPACE) -> RaggedArray:
    """Hash the words of each text, in order. Hashes are case-sensitive and cover every byte."""
    data, starts, lengths = _find_word_spans(texts, alphabet)
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return splitmix64_mix(
            uint64_windows[offsets]
            & _PREFIX_BYTE_MASKS.take(remaining_bytes, mode="clip")
        )

    hashes = (
        hash_chunks(starts.values, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_word_indices = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_word_indices] - 1) // 8
    tails = RaggedArray.of(
        np.repeat(long_word_indices, tail_chunk_counts), tail_chunk_counts
    )
    tail_offsets = 8 * ranges(1, tail_chunk_counts)
    tail_hashes = hash_chunks(
        starts.values[tails.values] + tail_offsets, lengths[tails.values] - tail_offsets
    )
    hashes[long_word_indices] += tails.sum(
        splitmix64_mix(tail_hashes + tail_offsets.view(np.uint64) * GOLDEN_RATIO_64)
    )
    return RaggedArray(hashes, starts.offsets)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each word n-gram, indexed by its start position."""
    ngram_count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, n):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + ngram_count]
    return splitmix64_mix(hashes)


def _find_word_spans(
    texts: pa.Array, alphabet: bytes
) -> tuple[bytes, RaggedArray, np.ndarray]:
    """Return the space-joined text buffer, each text's word offsets in it, and the word lengths."""
    padded_texts = from_binary(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    data = padded_texts.values.tobytes() + b" " * 8
    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    return (
        data,
        RaggedArray(starts, np.searchsorted(starts, padded_texts.offsets)),
        boundaries[1::2] - boundaries[0::2],
    )
