"""Skew-tolerant join helpers.

Adaptive Query Execution (AQE) splits a skewed key across tasks only if each side of the join has
its own shuffle, the next step does not reuse the join's partitioning, and the skewed key is not on
the right side of a left, semi or anti join. A plain join to a per-key aggregate violates the first
condition, and a plain join followed by a groupBy on the join key violates the second.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]
BROADCAST_MEMORY_BYTES = 32 << 20
BROADCAST_KEY_BYTES = 24
BITMAP_WORDS = 1 << 20


def to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the uncompressed size is within `BROADCAST_MEMORY_BYTES`.

    Larger DataFrames are returned unchanged for a shuffle join. Nested columns are not supported.
    """
    variable_sizes = [
        F.octet_length(name)
        for name, dtype in materialized_df.dtypes
        if dtype in ("string", "binary")
    ]
    fixed_size = F.lit(16 + 8 * len(materialized_df.columns))
    sizes = materialized_df.agg(*map(F.sum, [fixed_size, *variable_sizes])).first()
    can_broadcast = sum(size or 0 for size in sizes) <= BROADCAST_MEMORY_BYTES
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def shuffled(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a growing input gets the same plan at any size.

    Spark estimates size from compressed files, which is a poor predictor of broadcast memory.
    """
    return rows.hint("merge")


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    how: str = "inner",
    nulls_match: bool = True,
) -> DataFrame:
    """Join `rows` to a DataFrame that is unique on `keys`, allowing AQE to split skewed keys.

    The join uses null-safe equality. Spark hashes null-safe keys differently from grouping keys,
    which forces the dedicated shuffles that AQE needs. Consecutive lookups on the same keys would
    share a shuffle, so join their right sides first.

    `nulls_match=False` adds a plain equality condition, which lets Catalyst push a filter on the
    join key down to both sides. This is useful for views.
    """
    aliases = {key: f"_lookup_{key}" for key in to_key_list(keys)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if not nulls_match:
        conditions += [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def flag_matches(
    rows: DataFrame, lookup_df: DataFrame, keys: Keys, flag_col: str
) -> DataFrame:
    """Flag rows whose key exists in `lookup_df`, which must be unique on `keys`."""
    keys_df = lookup_df.select(*to_key_list(keys), F.lit(True).alias(flag_col))
    return lookup(rows, keys_df, keys, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def flag_possible_matches(
    rows: DataFrame, keys_df: DataFrame, keys: Keys, flag_col: str
) -> DataFrame:
    """Flag rows whose key may exist in `keys_df`, without shuffling `rows`.

    The keys are hashed into a bounded bitmap (a single-hash Bloom filter) and broadcast. There are
    no false negatives, but false positives increase as the bitmap fills, so follow this with an
    exact join on the flagged rows.
    """
    bit_index = F.pmod(F.xxhash64(*to_key_list(keys)), F.lit(BITMAP_WORDS * 64))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    joined_df = rows.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    return joined_df.select(*rows.columns, is_set.alias(flag_col))


def prefilter_by_keys(large_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter `large_df` to the keys present in `rows`.

    A left join from a small batch to a large table shuffles the table. This semi join only scans
    it, provided that Spark can tell from the batch's file sizes that the batch is small.
    """
    return lookup(
        large_df, rows.select(key).distinct(), key, "left_semi", nulls_match=False
    )


def prefilter_if_broadcastable(
    large_df: DataFrame, materialized_df: DataFrame, key: str
) -> DataFrame:
    """Filter `large_df` to the numeric keys in `materialized_df` if they fit in a broadcast.

    Otherwise return it unchanged, since filtering would need the shuffle it is meant to avoid.
    """
    if materialized_df.count() * BROADCAST_KEY_BYTES > BROADCAST_MEMORY_BYTES:
        return large_df
    return large_df.join(
        F.broadcast(materialized_df.select(key)), key, "left_semi"
    ).select(*large_df.columns)


def find_unreferenced_parents(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    """Return the parent rows that no child references. `parents` must be unique on `key`."""
    child_keys_df = children.select(key).distinct()
    return parents.join(child_keys_df, key, "left_anti").select(*parents.columns)


def expand(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children, as the union of an inner join and an anti join.

    A parent without children yields one null-padded row. A plain left join would send all children
    of a parent to a single task.
    """
    return union_by_name(
        [parents.join(children, key), find_unreferenced_parents(parents, children, key)]
    )


def repeat_rows(
    rows: DataFrame, key: str, times: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row by the count in column `times`, repartitioning large counts in chunks."""
    count, start = F.col(times), F.col("_start")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.filter(count > 0)
        .withColumn("_start", F.explode(F.sequence(F.lit(1), count, F.lit(chunk))))
        .repartition(num_partitions, key, "_start")
        .withColumn(
            "_copy", F.explode(F.sequence(start, F.least(count, start + chunk - 1)))
        )
        .drop("_start", "_copy")
    )
