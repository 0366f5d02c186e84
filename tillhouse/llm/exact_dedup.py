"""Exact deduplication by most-significant-digit radix partitioning.

Documents are first bucketed by byte length. Each pass splits every bucket on the next bytes of its
texts. A bucket is resolved once it holds a single document or its texts are fully consumed, so its
texts are equal byte for byte and the result does not rely on a hash.

The first pass groups on short prefixes and resolves most documents. Later passes process only the
remaining bytes of unresolved documents and use increasingly wide digits, so four passes cover texts
of 270 KB. Buckets are counted by partial aggregation and joined back in a way that lets adaptive
query execution split skewed partitions, so no single task has to hold all duplicates of a text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import doc_id, text_or_empty
from tillhouse.llm.tasks import with_shuffle_cleanup
from tillhouse.operators.joins import broadcast_if_small, lookup, union_by_name
from tillhouse.sources.scratch import pin, temporary_pins

WIDTH_GROWTH = 16
MAX_WIDTH = 4 << 20


def group_equal_texts(
    docs: DataFrame, *, carry: Mapping[str, Column] | None = None, first_width: int = 64
) -> DataFrame:
    """Group exact duplicates, returning `doc_id`, `keep_id`, `group_size` and `kept` for each row.

    The largest `doc_id` in each group is kept. `carry` maps additional output column names to
    expressions over `docs`. `first_width` is the number of bytes compared in the first pass.

    Null and empty texts are treated as equal. Texts are compared in full regardless of length.
    Duplicate rows each count towards `group_size` and get the same `kept` value. A null `doc_id`
    sorts lowest, so it is kept only if its group has no other id. Empty input gives empty output.
    """
    if first_width < 1:
        raise ValueError("a pass must read at least one byte")
    extra_columns = [column.alias(name) for name, column in (carry or {}).items()]
    pending_df = docs.select(
        doc_id(),
        F.struct(F.lit(0).alias("_filler"), *extra_columns).alias("carried"),
        F.octet_length(text_or_empty()).cast("long").alias("bucket"),
        text_or_empty().cast("binary").alias("unread"),
    )
    with with_shuffle_cleanup(docs.sparkSession), temporary_pins() as pin_result:
        resolved_dfs, width = [], first_width
        while not resolved_dfs or not pending_df.isEmpty():
            bucketed_df = _split_buckets(pending_df, width)
            resolved_dfs.append(bucketed_df.filter(F.col("bucket").isNull()))
            pending_df = bucketed_df.filter(F.col("bucket").isNotNull())
            width = min(width * WIDTH_GROWTH, MAX_WIDTH)

        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        groups_df = union_by_name(resolved_dfs).select(
            "doc_id", "keep_id", "group_size", is_kept, "carried.*"
        )
        return pin_result(groups_df.drop("_filler"))


def _split_buckets(df: DataFrame, width: int) -> DataFrame:
    """Run one radix pass over the next `width` bytes. Resolved rows get a null `bucket`."""
    keyed_df = df.select(
        "doc_id",
        "carried",
        "bucket",
        "unread",
        F.substring("unread", 1, width).alias("digit"),
    )
    duplicate_keys_df = pin(
        keyed_df.groupBy("bucket", "digit")
        .agg(
            F.count("*").alias("members"),
            F.max("doc_id").alias("last_id"),
            F.max(F.length("unread")).alias("length"),
        )
        .filter(F.col("members") > 1)
        .withColumn(
            "child", F.when(F.col("length") > width, F.monotonically_increasing_id())
        )
    )
    remaining_bytes = F.when(
        F.col("child").isNotNull(), F.substr("unread", F.lit(width + 1))
    )
    return pin(
        lookup(
            keyed_df, broadcast_if_small(duplicate_keys_df), ["bucket", "digit"], "left"
        ).select(
            "doc_id",
            "carried",
            F.coalesce("last_id", "doc_id").alias("keep_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            F.col("child").alias("bucket"),
            remaining_bytes.alias("unread"),
        )
    )
