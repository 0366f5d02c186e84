"""Shingling, MinHash signatures and similarity comparisons for the documents within a task."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, ranges, run_offsets
from tillhouse.llm.words import hash_ngrams, hash_words

NUM_PERMUTATIONS = 128
# A sketch stores two bits per MinHash token, as two bit planes of two 64-bit words each.
SKETCH_WORDS = 4
SKETCH_COLLISION_PROBABILITY = 0.25
_COLUMN_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, n: int) -> RaggedArray:
    """Return the distinct hashes of each text's `n`-word shingles, after ASCII lowercasing.

    A text with fewer than `n` words uses its whole word sequence as its only shingle.
    """
    words = hash_words(pc.ascii_lower(texts))
    sizes = words.sizes
    starts = sizes_to_offsets(sizes + n - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], sizes)] = words.values
    counts = np.minimum(sizes, np.maximum(sizes - n + 1, 1))
    shingles = RaggedArray.of(
        hash_ngrams(padded, n)[ranges(starts[:-1], counts)], counts
    )

    hashes = shingles.values
    for start, stop in pairwise(shingles.offsets.tolist()):
        hashes[start:stop].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[shingles.offsets[:-1][counts > 0]] = True
    return RaggedArray(hashes[is_first], sizes_to_offsets(is_first)[shingles.offsets])


def compute_minhash_tokens(sets: RaggedArray, seed: int) -> np.ndarray:
    """Compute each set's MinHash signature as `NUM_PERMUTATIONS` 16-bit tokens."""
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=NUM_PERMUTATIONS, dtype=np.uint32
        )
        | 1
    )
    elements = (sets.values >> 32).astype(np.uint32) | 1
    is_nonempty = sets.sizes > 0
    starts = sets.offsets[:-1][is_nonempty]
    permuted = np.empty_like(elements)
    min_hashes = np.zeros((NUM_PERMUTATIONS, len(sets)), np.uint32)
    for row, multiplier in zip(min_hashes, multipliers, strict=True):
        row[is_nonempty] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return ((min_hashes.T * np.uint32(0x9E3779B1)) >> 16).astype(np.uint16, order="C")


def mean_similarity(tokens: np.ndarray) -> float:
    """Return the mean fraction of matching MinHash tokens over all pairs of sets.

    Intended for a small number of sets. Returns 0 if there are fewer than two.
    """
    left, right = np.triu_indices(len(tokens), 1)
    return np.count_nonzero(tokens[left] == tokens[right]) / max(
        len(left) * NUM_PERMUTATIONS, 1
    )


def build_sketches(tokens: np.ndarray) -> np.ndarray:
    return np.packbits(np.hstack([tokens & 1, tokens & 2]) > 0, axis=1)


def find_similar_sketch_pairs(
    nodes: np.ndarray, sketches: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs whose sketches differ in at most `max_distance` tokens.

    Only rows in the same run of equal `nodes` are compared. Iteration d compares row i with row
    i + d, vectorized across all nodes.
    """
    bit_planes = np.ascontiguousarray(sketches.reshape(-1, SKETCH_WORDS).T)
    node_offsets = run_offsets(nodes)
    left = np.arange(len(nodes), dtype=np.int32)
    remaining_rows = np.repeat(node_offsets[1:], np.diff(node_offsets)) - left - 1
    left_indices = [left[:0]]
    right_indices = [left[:0]]
    for offset in range(1, int(remaining_rows.max(initial=0)) + 1):
        left = left[remaining_rows[left] >= offset]
        diff = bit_planes.take(left, axis=1) ^ bit_planes.take(left + offset, axis=1)
        distances = np.bitwise_count(diff[0] | diff[2]) + np.bitwise_count(
            diff[1] | diff[3]
        )
        left_indices.append(left[distances <= max_distance])
        right_indices.append(left_indices[-1] + offset)
    return np.concatenate(left_indices), np.concatenate(right_indices)


def find_similar_set_pairs(
    sets: RaggedArray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of sets whose exact Jaccard similarity is at least `threshold`.

    Intended for a small number of sets.
    """
    order = np.argsort(sets.values)
    doc_freqs = np.diff(run_offsets(sets.values[order]))
    is_shared = doc_freqs > 1
    postings = RaggedArray.of(
        sets.owners()[order][is_shared.repeat(doc_freqs)], doc_freqs[is_shared]
    )

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(postings), _COLUMN_BATCH_SIZE):
        batch = postings.rows(start, start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((len(sets), len(batch)), np.float32)
        incidence[batch.values, batch.owners()] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    union_sizes = np.add.outer(sets.sizes, sets.sizes) - intersection_sizes
    is_similar = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    return np.nonzero(np.triu(is_similar & (intersection_sizes > 0), 1))
