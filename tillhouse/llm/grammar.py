"""Re-Pair grammar compression of token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each iteration replaces
a batch of the most frequent pairs rather than one, so a shard takes about ten iterations. When two
occurrences overlap, the more frequent pair takes precedence, as it would without batching.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, ranges

# Storing a rule costs as much as four symbols, so replacing a rarer pair would not save space.
MIN_PAIR_COUNT = 5
INITIAL_BATCH_SIZE = 1024
BATCH_GROWTH = 3
# Stop when an iteration at the maximum batch size removes less than this fraction of the symbols.
MIN_SAVING = 0.01
_TABLE_BITS = 18
_NO_RULE = (1 << 15) - 1


@dataclass(frozen=True)
class Grammar:
    """A grammar that maps symbols to sequences of token ids.

    Symbols below `len(terminals)` index into `terminals`. Each higher symbol expands to a pair of
    earlier symbols, given by its row in `rules`. `lengths` holds each symbol's expanded length.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Decode `symbols` to token ids, expanding each distinct input symbol only once."""
        symbols = symbols.astype(np.intp)
        lengths = self.lengths.astype(np.intp)
        pending = np.flatnonzero(np.bincount(symbols))
        offsets = sizes_to_offsets(lengths[pending])
        starts = np.zeros_like(lengths)
        positions = offsets[:-1]
        starts[pending] = positions
        expanded = np.empty(offsets[-1], np.uint32)
        while len(pending):
            is_rule = pending >= len(self.terminals)
            expanded[positions[~is_rule]] = self.terminals[pending[~is_rule]]
            left, right = self.rules[pending[is_rule] - len(self.terminals)].T
            pending = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[is_rule], positions[is_rule] + lengths[left]]
            )
        return expanded.take(ranges(starts.take(symbols), lengths.take(symbols)))


def compress(token_ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress `token_ids` and return the grammar and the encoded symbol sequence.

    Symbols are 16-bit unless the distinct token ids would fill more than half of that range.
    """
    is_used = np.zeros(int(token_ids.max(initial=0)) + 1, bool)
    is_used[token_ids] = True
    terminals = np.flatnonzero(is_used).astype(np.uint32)
    dtype = np.dtype("<u2" if len(terminals) <= 1 << 15 else "<u4")
    sequence = (np.cumsum(is_used) - 1).astype(dtype).take(token_ids)

    rules = np.empty((0, 2), dtype)
    lengths = np.ones(len(terminals), np.uint32)
    batch_size = INITIAL_BATCH_SIZE
    while len(sequence) > MIN_PAIR_COUNT and (
        capacity := np.iinfo(dtype).max - len(lengths)
    ):
        previous_length = len(sequence)
        sequence, pairs = _replace_pairs(
            sequence, min(batch_size, capacity, _NO_RULE), len(lengths)
        )
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype=np.uint32)])
        if (
            batch_size >= _NO_RULE
            and previous_length - len(sequence) < MIN_SAVING * previous_length
        ):
            break
        batch_size *= BATCH_GROWTH
    return Grammar(terminals, rules, lengths), sequence


def _replace_pairs(
    sequence: np.ndarray, batch_size: int, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace one batch of frequent pairs. Return the shortened sequence and the new rules."""
    width = sequence.itemsize
    pairs = np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=(width,)
    ).copy()
    candidates = _most_frequent_pairs(pairs, batch_size)
    ranks = _lookup_pair_ranks(candidates, pairs)

    # All pairs in a run of one symbol have the same rank, so break ties in favour of even positions.
    precedence = ranks << 1
    precedence[1::2] += 1
    is_selected = ranks != _NO_RULE
    outranks_next = precedence[:-1] < precedence[1:]
    is_selected[:-1] &= outranks_next
    is_selected[1:] &= ~outranks_next
    positions = np.flatnonzero(is_selected)
    ranks = ranks.take(positions).astype(np.intp)
    is_frequent = np.bincount(ranks, minlength=len(candidates)) >= MIN_PAIR_COUNT
    replace_mask = is_frequent.take(ranks)
    positions = positions[replace_mask]
    ranks = ranks[replace_mask]

    sequence[positions] = (
        (np.cumsum(is_frequent) + first_symbol - 1).astype(sequence.dtype).take(ranks)
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    return sequence.compress(keep_mask), candidates[is_frequent].view(
        sequence.dtype
    ).reshape(-1, 2)


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return up to `limit` pairs occurring at least `MIN_PAIR_COUNT` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    is_frequent = np.pad(
        sorted_pairs[MIN_PAIR_COUNT - 1 :] == sorted_pairs[: 1 - MIN_PAIR_COUNT], 1
    )
    starts, stops = np.flatnonzero(is_frequent[1:] != is_frequent[:-1]).reshape(-1, 2).T
    # Break ties by hash. Otherwise, each pair in an ascending sequence would block the next.
    precedence = ((starts - stops) << _TABLE_BITS) + _hash_to_slots(
        sorted_pairs[starts]
    ).astype(np.int64)
    return sorted_pairs[starts[np.argsort(precedence, kind="stable")[:limit]]]


def _lookup_pair_ranks(candidates: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Look up each pair's index in `candidates` using a hash table, or `_NO_RULE` if absent.

    On a hash collision, the less frequent candidate is deferred to a later iteration.
    """
    table = np.full(1 << _TABLE_BITS, _NO_RULE, np.uint16)
    np.minimum.at(
        table, _hash_to_slots(candidates), np.arange(len(candidates), dtype=np.uint16)
    )
    ranks = table.take(_hash_to_slots(pairs))
    is_mismatch = (
        np.pad(candidates, (0, _NO_RULE + 1 - len(candidates))).take(ranks) != pairs
    )
    return ranks | is_mismatch * np.uint16(_NO_RULE)


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return (pairs * pairs.dtype.type((GOLDEN_RATIO_64 >> (64 - bits)) | 1)) >> (
        bits - _TABLE_BITS
    )
