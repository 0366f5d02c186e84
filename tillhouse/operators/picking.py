"""Per-key deduplication and string aggregation.

These use aggregations rather than windows, so skewed keys are partially aggregated before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Keys, to_key_list

# `concat_texts_per_key` sorts each key's rows in chunks of at most 2 ** 16.
CHUNK_BITS = 16


def latest_per_key(df: DataFrame, keys: Keys, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key by `order_by`. All values come from the same row."""
    return _select_row_per_key(df, to_key_list(keys), order_by, F.max_by)


def first_per_key(df: DataFrame, keys: Keys, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key by `order_by`. All values come from the same row."""
    return _select_row_per_key(df, to_key_list(keys), order_by, F.min_by)


def concat_texts_per_key(
    df: DataFrame, key: str, text_col: str, position: str, separator: str
) -> DataFrame:
    """Concatenate non-null strings per key in `position` order and count them in `text_count`.

    `position` must be a unique integer column. Chunks of adjacent positions are sorted and
    concatenated separately, so the final aggregation holds only the text it returns.
    """

    def concat_sorted(order_col: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct(order_col, text_col)))
        return F.array_join(sorted_parts.getField(text_col), separator).alias(text_col)

    chunks_df = (
        df.filter(F.col(text_col).isNotNull())
        .groupBy(key, F.shiftright(position, CHUNK_BITS).alias("_chunk"))
        .agg(F.count("*").alias("text_count"), concat_sorted(position))
    )
    return chunks_df.groupBy(key).agg(
        F.sum("text_count").alias("text_count"), concat_sorted("_chunk")
    )


def _select_row_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_picked")
    )
    return deduplicated_df.select(*keys, "_picked.*")
