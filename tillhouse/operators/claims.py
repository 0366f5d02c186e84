"""Resolve uniqueness conflicts in order, for claimants that each need several unique values.

A claimant wins if no earlier winner holds any of its claims, and a loser acquires none. This
creates dependency chains: if B loses an id to A, B's email stays available for C. Deduplicating
each value independently by its first claimant would incorrectly reject C.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.operators.ordering import with_running_values
from tillhouse.sources.scratch import pin

SLICE_ROWS = 200_000

# If a claimant spans slices and gets different verdicts, the highest value takes precedence.
WON, WAITING, LOST = 0, 1, 2


def find_losing_claimants(
    claims_df: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return the claimants that lose a conflict when all are processed in ascending order.

    `claims_df` must have distinct, non-null rows of `claimant` (bigint) and `claim` (string). The
    result is exact, and only contested claims are processed.

    A join pass resolves simple duplicates and hot keys: a claimant that is earliest on all its
    claims wins, and conflicting claimants lose. The remaining dependency chains are partitioned
    into slices of about `slice_rows` rows and swept once in parallel, resolving chains contained in
    one slice. Join passes then repeat while each resolves at least `slice_rows` rows. The remainder
    is inherently sequential and is swept one slice at a time, so no row is swept more than twice.
    """
    loser_dfs = [claims_df.select("claimant").limit(0)]
    pending_df = claims_df
    previous_count = 0
    for iteration in count():
        contested = pin(_find_contested_claims(pending_df))
        row_count = contested.count()
        if row_count == 0:
            break
        if iteration > 0 and row_count <= slice_rows:
            loser_dfs.append(
                pin(_filter_claimants_by_verdict(_sweep(contested, 1), LOST))
            )
            break
        if iteration > 2 and previous_count - row_count < slice_rows:
            loser_dfs.extend(_resolve_slices_sequentially(contested, slice_rows))
            break

        use_sweep = iteration == 1
        verdicts_df = pin(
            _sweep(contested, ceil(row_count / slice_rows))
            if use_sweep
            else _assign_verdicts(contested)
        )
        taken_df = contested.join(
            _filter_claimants_by_verdict(verdicts_df, WON), "claimant"
        )
        unresolved_df = contested.join(
            _filter_claimants_by_verdict(verdicts_df, WAITING), "claimant"
        )
        conflicting_df = pin(_find_conflicting_claimants(taken_df, unresolved_df))
        loser_dfs += [_filter_claimants_by_verdict(verdicts_df, LOST), conflicting_df]
        pending_df = lookup(unresolved_df, conflicting_df, "claimant", "left_anti")
        previous_count = row_count
    return union_by_name(loser_dfs)


def _filter_claimants_by_verdict(verdicts_df: DataFrame, verdict: int) -> DataFrame:
    return verdicts_df.filter(F.col("verdict") == verdict).select("claimant")


def _find_conflicting_claimants(taken: DataFrame, claims_df: DataFrame) -> DataFrame:
    return (
        claims_df.join(taken.select("claim"), "claim", "left_semi")
        .select("claimant")
        .distinct()
    )


def _find_contested_claims(claims_df: DataFrame) -> DataFrame:
    """Return claims with multiple claimants, adding the `earliest` and `latest` claimant."""
    conflicts_df = (
        claims_df.groupBy("claim")
        .agg(F.min("claimant").alias("earliest"), F.max("claimant").alias("latest"))
        .filter(F.col("earliest") < F.col("latest"))
    )
    return lookup(claims_df.select("claimant", "claim"), conflicts_df, "claim")


def _assign_verdicts(contested: DataFrame) -> DataFrame:
    """Mark each claimant `WON` if it is the earliest on all its claims, otherwise `WAITING`."""
    verdict = F.when(F.col("earliest") == F.col("claimant"), WON).otherwise(WAITING)
    return contested.groupBy("claimant").agg(F.max(verdict).alias("verdict"))


def _resolve_slices_sequentially(
    contested: DataFrame, slice_rows: int
) -> Iterator[DataFrame]:
    """Yield each slice's losers, carrying forward only taken claims that appear in later slices."""
    sorted_df = pin(contested.sort("claimant", "claim"))
    taken_df = sorted_df.limit(0)
    for first_claimant, last_claimant in _compute_slice_bounds(sorted_df, slice_rows):
        slice_df = sorted_df.filter(
            F.col("claimant").between(first_claimant, last_claimant)
        )
        losers_df = _find_conflicting_claimants(taken_df, slice_df)
        if first_claimant < last_claimant:
            eligible_df = lookup(slice_df, losers_df, "claimant", "left_anti")
            losers_df = losers_df.union(
                _filter_claimants_by_verdict(_sweep(eligible_df, 1), LOST)
            )
        yield (losers_df := pin(losers_df))
        winning_claims_df = lookup(slice_df, losers_df, "claimant", "left_anti")
        taken_df = pin(
            taken_df.union(winning_claims_df).filter(F.col("latest") > last_claimant)
        )


def _compute_slice_bounds(
    contested: DataFrame, slice_rows: int
) -> list[tuple[int, int]]:
    """Return each slice's first and last claimant. An oversized claimant gets its own slice."""
    counts_df = contested.groupBy("claimant").count()
    cumulative_df = with_running_values(
        pin(counts_df), ["claimant"], sums={"end": F.col("count")}
    )
    claim_count = F.col("count")
    start_offset = F.col("end") - F.col("count")
    slices = cumulative_df.groupBy(
        F.floor(start_offset / slice_rows), claim_count > slice_rows
    )
    return sorted(
        row[-2:] for row in slices.agg(F.min("claimant"), F.max("claimant")).collect()
    )


def _sweep(contested: DataFrame, slices: int) -> DataFrame:
    """Scan each slice in order and return a verdict per claimant. A claimant whose outcome depends
    on an earlier, unresolved claimant is `WAITING`."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        is_first_slice = slices == 1 or TaskContext.get().partitionId() == 0
        taken_claims = set()
        unresolved_claims = set()
        claimants = []
        verdicts = []

        def may_be_in_earlier_slice(claimant: int) -> bool:
            """Check if `claimant` may have rows in an earlier slice, as this slice's first can."""
            return not is_first_slice and claimant <= claimants[0]

        for claimant, claimant_rows in groupby(rows, key=itemgetter(0)):
            _, claims, earliest_claimants = zip(*claimant_rows, strict=True)
            claimants.append(claimant)
            earliest = min(earliest_claimants)
            if not taken_claims.isdisjoint(claims):
                verdicts.append(LOST)
            elif (
                earliest < claimant and may_be_in_earlier_slice(earliest)
            ) or not unresolved_claims.isdisjoint(claims):
                verdicts.append(WAITING)
                unresolved_claims.update(claims)
            else:
                verdicts.append(WON)
                (
                    unresolved_claims
                    if may_be_in_earlier_slice(claimant)
                    else taken_claims
                ).update(claims)
        yield pa.record_batch(
            {
                "claimant": pa.array(claimants, pa.int64()),
                "verdict": pa.array(verdicts, pa.int32()),
            }
        )

    return (
        contested.select("claimant", "claim", "earliest")
        .repartitionByRange(slices, "claimant", "claim")
        .sortWithinPartitions("claimant")
        .mapInArrow(resolve_partition, "claimant bigint, verdict int")
        .groupBy("claimant")
        .agg(F.max("verdict").alias("verdict"))
    )
