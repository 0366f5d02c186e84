"""A BM25 inverted index with batched block-max WAND search (Ding and Suel, 2011).

Each entry's weights are normalised to sum to 1, so a score is the fraction of the entry's
self-score that a query achieves, and one threshold works for entries of any length. Posting lists
are split into blocks at the same entry boundaries (Dimopoulos et al., 2013), and each block stores
its maximum weight. A search prunes blocks whose score upper bound is below the threshold and runs
WAND on the rest. The results are identical to exhaustively scoring every entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import (
    RaggedArray,
    slice_by_size,
    sizes_to_offsets,
    ranges,
    run_offsets,
)

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4
# Terms in more than this fraction of the entries are too frequent to select candidate blocks.
FREQUENT_TERM_FRACTION = 0.02
# Maximum fraction of the threshold that deferred frequent terms may contribute to any entry.
UPPER_BOUND_FRACTION = 0.6
# Bounds and scores are summed in different orders, so allow for floating-point error.
_SCORE_TOLERANCE = 1e-9
_LOWEST_BIT = np.array(
    [(mask & -mask).bit_length() - 1 for mask in range(1 << BLOCK_ENTRIES)]
)

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An index of `entries` (lists of hashed words) for retrieving scores of at least `threshold`.

    Each row stores one term's postings in one block: an entry bitmask, the weights and their
    maximum. Rows of frequent terms are deferred (excluded from candidate selection) as long as they
    contribute at most `ceilings[block]`, which is below the threshold, to any entry in their block.
    """

    def __init__(self, entries: RaggedArray, threshold: float):
        self.threshold = threshold
        self._blocks = -(-len(entries) // BLOCK_ENTRIES)
        term_ids, self._terms = pd.Index(entries.values).factorize()
        postings, tf = np.unique(
            term_ids * len(entries) + entries.owners(), return_counts=True
        )
        term, entry = np.divmod(postings, len(entries))
        doc_freq = np.bincount(term)
        idf = np.log1p((len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * entries.sizes / entries.sizes.mean())
        weight = idf[term] * tf * (K1 + 1) / (tf + length_norm[entry])

        row_keys, row = np.unique(
            term * self._blocks + entry // BLOCK_ENTRIES, return_inverse=True
        )
        row_term, self._block = np.divmod(row_keys, self._blocks)
        self._weights = np.zeros((len(row_keys), BLOCK_ENTRIES))
        self._weights[row, entry % BLOCK_ENTRIES] = (
            weight / np.bincount(entry, weight)[entry]
        )
        self._masks = (self._weights > 0) @ (1 << np.arange(BLOCK_ENTRIES))
        self._maxima = self._weights.max(axis=1)

        is_frequent = doc_freq > max(2, FREQUENT_TERM_FRACTION * len(entries))
        self._frequent_number = np.cumsum(is_frequent) * is_frequent
        self._set_aside(np.flatnonzero(is_frequent[row_term]), doc_freq[row_term])
        self._aside_terms = self._frequent_number[row_term[self._aside.values]]
        essential = np.setdiff1d(
            np.arange(len(row_keys)), self._aside.values, assume_unique=True
        )
        self._lists = RaggedArray.of(
            essential, np.bincount(row_term[essential], minlength=len(doc_freq))
        )

    def term_numbers(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each hashed word, or -1 if it is not in the index."""
        return self._terms.get_indexer(word_hashes)

    def search(
        self, queries: RaggedArray, rows_per_batch: int = 1 << 17
    ) -> Iterator[Hits]:
        """Yield batches of (query, entry, score) for all scores at or above the threshold.

        Each query is a list of distinct term IDs.
        """
        query_costs = queries.sum(self._lists.sizes[queries.values]) + queries.sizes + 1
        for batch in slice_by_size(query_costs, rows_per_batch):
            pairs, pair_idx, row = self._live_blocks(
                queries.rows(batch.start, batch.stop)
            )
            for hit_pairs, position, score in self._wand(pairs, pair_idx, row):
                query, block = np.divmod(hit_pairs, self._blocks)
                yield batch.start + query, block * BLOCK_ENTRIES + position, score

    def _set_aside(self, frequent_rows: np.ndarray, doc_freq: np.ndarray) -> None:
        rows = frequent_rows[
            np.lexsort((-doc_freq[frequent_rows], self._block[frequent_rows]))
        ]
        offsets = run_offsets(self._block[rows])
        prefix_sums = np.cumsum(np.pad(self._weights[rows], ((1, 0), (0, 0))), axis=0)
        bounds = (
            prefix_sums[1:] - prefix_sums[offsets[:-1].repeat(np.diff(offsets))]
        ).max(axis=1)
        can_defer = bounds <= UPPER_BOUND_FRACTION * self.threshold
        block = self._block[rows[can_defer]]
        self._aside = RaggedArray.of(
            rows[can_defer], np.bincount(block, minlength=self._blocks)
        )
        self.ceilings = np.zeros(self._blocks)
        np.maximum.at(self.ceilings, block, bounds[can_defer])

    def _live_blocks(
        self, queries: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate (query, block) pairs that remain after block-max pruning, along
        with the pair index and the posting row of each of their cursors."""
        query_ids = queries.owners()
        terms = queries.values
        starts = self._lists.offsets[terms]
        sizes = self._lists.offsets[terms + 1] - starts
        row = self._lists.values[ranges(starts, sizes)]
        pair_idx, pairs = pd.factorize(
            query_ids.repeat(sizes) * self._blocks + self._block[row]
        )
        bounds = (
            np.bincount(pair_idx, self._maxima[row])
            + self.ceilings[pairs % self._blocks]
        )
        is_candidate = bounds >= self.threshold - _SCORE_TOLERANCE
        active = np.flatnonzero(is_candidate[pair_idx])
        pairs = pairs[is_candidate]
        pair_idx = (np.cumsum(is_candidate) - 1)[pair_idx[active]]
        row = row[active]

        has_term = np.zeros((len(queries), self._frequent_number.max() + 1), bool)
        has_term[query_ids, self._frequent_number[terms]] = True
        query, block = np.divmod(pairs, self._blocks)
        sizes = self._aside.sizes[block]
        deferred = ranges(self._aside.offsets[block], sizes)
        deferred_pair = np.arange(len(pairs))
        deferred_pair = deferred_pair.repeat(sizes)
        matched = np.flatnonzero(
            has_term[query[deferred_pair], self._aside_terms[deferred]]
        )
        pair_idx = np.concatenate([pair_idx, deferred_pair[matched]])
        return (
            pairs,
            pair_idx,
            np.concatenate([row, self._aside.values[deferred[matched]]]),
        )

    def _wand(
        self, pairs: np.ndarray, pair_idx: np.ndarray, row: np.ndarray
    ) -> Iterator[Hits]:
        """Run WAND on all (query, block) pairs at once. A cursor is a bitmask of unread postings.

        The pivot is the first entry at which the maxima of the cursors at or before it sum to at
        least the threshold. Each iteration skips to the pivot, scores it and advances past it.
        """
        cursors = self._masks[row]
        while len(pair_idx):
            flat_idx = _LOWEST_BIT[cursors] * len(pairs) + pair_idx
            bounds = np.bincount(
                flat_idx, self._maxima[row], BLOCK_ENTRIES * len(pairs)
            )
            below_threshold = (
                bounds.reshape(BLOCK_ENTRIES, -1).cumsum(axis=0)
                < self.threshold - _SCORE_TOLERANCE
            )
            pivots = below_threshold.sum(axis=0)

            active = np.flatnonzero(pivots[pair_idx] < BLOCK_ENTRIES)
            pair_idx = pair_idx[active]
            row = row[active]
            cursors = cursors[active]
            scores = np.bincount(
                pair_idx, self._weights[row, pivots[pair_idx]], len(pairs)
            )
            hits = np.flatnonzero(scores >= self.threshold)
            yield pairs[hits], pivots[hits], scores[hits]

            cursors &= -2 << pivots[pair_idx]
            active = np.flatnonzero(cursors)
            pair_idx = pair_idx[active]
            row = row[active]
            cursors = cursors[active]


def distinct_terms(
    query_ids: np.ndarray, term_ids: np.ndarray, num_queries: int
) -> RaggedArray:
    """Return the deduplicated term IDs of each query, excluding unknown terms."""
    pairs = np.sort(((query_ids << 32) | term_ids)[term_ids >= 0])
    pairs = pairs[run_offsets(pairs)[:-1]]
    return RaggedArray(
        pairs & 0xFFFFFFFF,
        sizes_to_offsets(np.bincount(pairs >> 32, minlength=num_queries)),
    )
