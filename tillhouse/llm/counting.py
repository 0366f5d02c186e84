"""Aggregate corpus-wide counts of hashed keys and return them to every block containing the key.

Each block sends its distinct keys once with their local counts, packed into one row per hash range.
The task that owns a range sums the counts and responds in request order, so responses do not need
to include the keys.

Regardless of key skew, a task receives requests from at most about `fan_in` senders. With more
blocks than that, senders are grouped into cohorts for tree aggregation: the partial sums are
exchanged in the same way, and the totals are propagated back to the senders.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    RaggedArray,
    from_binary,
    from_varints,
    sizes_to_offsets,
    run_offsets,
    splitmix64_mix,
    unique_with_inverse,
    to_binary,
    to_varints,
)

# Sorted keys are stored as their low 32 bits (`lows`) and delta-encoded high 32 bits (`steps`).
REQUEST_SCHEMA = "sender long, owner long, steps binary, lows binary, counts binary"
# Summing `distinct` over all responses gives the number of keys with a nonzero count.
RESPONSE_SCHEMA = "sender long, owner long, counts binary, distinct long"


@dataclass(frozen=True)
class CountExchange:
    """A count exchange among `senders`, with at most `keys` keys in total, `task_keys` per task."""

    senders: int
    keys: int
    task_keys: int
    fan_in: int

    @property
    def cohorts(self) -> int:
        return max(math.ceil(self.senders / self.fan_in), 1)

    @property
    def ranges(self) -> int:
        return max(math.ceil(self.keys / self.cohorts / self.task_keys), 1)

    def ask(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Build one block's requests inside a task. `keys` must be sorted and distinct."""
        return self._requests(
            sender, int(splitmix64_mix(np.array([sender], np.uint64))[0]), keys, counts
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one response row per request. Use `decode_counts` to read one sender's rows."""
        by_owner = requests.groupBy("owner")
        if self.cohorts == 1:
            return by_owner.applyInArrow(_respond_with_local_counts, RESPONSE_SCHEMA)
        parent_exchange = replace(self, senders=self.cohorts)

        def build_parent_requests(requests: pa.Table) -> pa.Table:
            owner, (keys, counts, _) = requests["owner"][0].as_py(), _sum_counts_by_key(
                requests
            )
            return pa.table(
                parent_exchange._requests(owner, owner // self.ranges, keys, counts)
            )

        totals = parent_exchange.answer(
            by_owner.applyInArrow(build_parent_requests, REQUEST_SCHEMA)
        )
        return by_owner.cogroup(totals.groupBy("sender")).applyInArrow(
            _respond_with_global_counts, RESPONSE_SCHEMA
        )

    def _requests(
        self, sender: int, cohort_key: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        high_bits = keys >> 32
        range_ids = ((high_bits * np.uint64(self.ranges)) >> 32).view(np.int64)
        offsets = run_offsets(range_ids)
        deltas = high_bits - np.roll(high_bits, 1)
        deltas[offsets[:-1]] = high_bits[offsets[:-1]]
        return pa.record_batch(
            {
                "sender": np.full(len(offsets) - 1, sender),
                "owner": cohort_key % self.cohorts * self.ranges
                + range_ids[offsets[:-1]],
                "steps": to_varints(RaggedArray(deltas, offsets)),
                "lows": to_binary(RaggedArray(keys.astype(np.uint32), offsets)),
                "counts": to_varints(RaggedArray(counts, offsets)),
            }
        )


def decode_counts(responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide counts of one sender's keys, in request order."""
    return from_varints(responses.sort_by("owner")["counts"])


def _decode_keys(requests: pa.Table) -> RaggedArray:
    low_bits = from_binary(requests["lows"], np.uint32)
    prefix_sums = sizes_to_offsets(from_varints(requests["steps"]))
    high_bits = prefix_sums[1:] - prefix_sums[low_bits.offsets[:-1]].repeat(
        low_bits.sizes
    )
    return RaggedArray(
        (high_bits.view(np.uint64) << 32) | low_bits.values, low_bits.offsets
    )


def _sum_counts_by_key(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Return the distinct keys, their summed counts, and each request's indices into those keys."""
    requested_keys = _decode_keys(requests)
    keys, key_indices = unique_with_inverse(requested_keys.values)
    counts = np.bincount(key_indices, from_varints(requests["counts"])).astype(np.int64)
    return keys, counts, RaggedArray(key_indices, requested_keys.offsets)


def _respond_with_local_counts(requests: pa.Table) -> pa.Table:
    _, counts, key_indices = _sum_counts_by_key(requests)
    return _build_responses(requests, key_indices, counts, np.count_nonzero(counts))


def _respond_with_global_counts(requests: pa.Table, totals: pa.Table) -> pa.Table:
    num_distinct = pc.sum(totals["distinct"]).as_py()
    return _build_responses(
        requests, _sum_counts_by_key(requests)[2], decode_counts(totals), num_distinct
    )


def _build_responses(
    requests: pa.Table, key_indices: RaggedArray, counts: np.ndarray, num_distinct: int
) -> pa.Table:
    return (
        requests.select(["sender", "owner"])
        .append_column(
            "counts",
            to_varints(RaggedArray(counts[key_indices.values], key_indices.offsets)),
        )
        .append_column("distinct", [np.pad([num_distinct], (0, len(requests) - 1))])
    )
