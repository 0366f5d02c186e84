"""Rebuild, query, validate and repair the validity ranges of an SCD Type 2 dimension.

To limit skew, every function first aggregates a member's rows by day or by block of days. Each
member then contributes about one row per calendar day to a window or join, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_distinct_from, is_true
from tillhouse.model.warehouse import Dimension
from tillhouse.operators.changes import update_where
from tillhouse.operators.joins import lookup
from tillhouse.operators.picking import latest_per_key

# Each block of days contains 2 ** 3 blocks from the level below.
BLOCK_BITS = 3


def replay_history(
    changes_df: DataFrame,
    dimension: Dimension,
    tracked_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Rebuild the versions, without surrogate keys, that merging each day's last change would give.

    `order_by` must start with the change timestamp. A new version starts on a member's first day
    and on each day whose final `tracked_cols` values differ from the previous day's.
    """
    member_id = dimension.member_id
    change_date = F.col(order_by[0]).cast("date")
    dated_df = changes_df.filter(F.col(member_id).isNotNull()).select(
        member_id, *dimension.attributes, *order_by, change_date.alias("valid_from")
    )
    daily_df = latest_per_key(dated_df, [member_id, "valid_from"], order_by)

    member_window = Window.partitionBy(member_id).orderBy("valid_from")
    tracked = F.struct(*tracked_cols)
    flagged_df = daily_df.withColumn(
        "_opens", is_distinct_from(tracked, F.lag(tracked).over(member_window))
    )
    valid_to = F.date_sub(F.lead("valid_from").over(member_window), 1)
    return (
        flagged_df.filter("_opens")
        .select(
            member_id, *dimension.attributes, "valid_from", valid_to.alias("valid_to")
        )
        .withColumn("is_active", F.col("valid_to").isNull())
    )


def join_version_as_of(
    df: DataFrame,
    date_col: str,
    versions_df: DataFrame,
    dimension: Dimension,
    attributes: Sequence[str],
) -> DataFrame:
    """Add the surrogate key and `attributes` of the member version valid on each row's `date_col`.

    If versions overlap, the highest key is used; if none covers the date, the columns are null.
    Every input row is returned exactly once.

    Each range is split into a few aligned blocks of 1, 8, 64, ... days, and each block keeps its
    highest key. A date falls in exactly one block of each size, so the point-in-time lookup needs
    only equi-joins and never compares ranges with each other.
    """
    member_id = dimension.member_id
    key = dimension.key
    date_bounds = df.agg(
        F.min(F.unix_date(date_col)), F.max(F.unix_date(date_col))
    ).first()
    min_day, max_day = (bound or 0 for bound in date_bounds)
    shifts = list(range(0, (max_day - min_day).bit_length() + BLOCK_BITS, BLOCK_BITS))

    def to_day_offset(col_name: str) -> Column:
        return F.unix_date(col_name).cast("long") - min_day

    # Extend ranges that reach the latest input date to the end of the largest block.
    stop = F.when(
        to_day_offset("valid_to") < max_day - min_day, to_day_offset("valid_to") + 1
    )
    ranges_df = versions_df.select(
        member_id,
        key,
        F.greatest(to_day_offset("valid_from"), F.lit(0)).alias("_start"),
        F.coalesce(stop, F.lit(1 << shifts[-1])).alias("_stop"),
        F.explode(F.lit(shifts)).alias("_shift"),
    )
    blocks_df = (
        _split_into_blocks(ranges_df)
        .groupBy(member_id, "_shift", "_block")
        .agg(F.max(key).alias(key))
    )
    matched_versions_df = (
        df.select(member_id, date_col)
        .distinct()
        .withColumn("_shift", F.explode(F.lit(shifts)))
        .withColumn("_block", _block_index(to_day_offset(date_col), F.col("_shift")))
        .join(blocks_df, [member_id, "_shift", "_block"])
        .groupBy(member_id, date_col)
        .agg(F.max(key).alias(key))
        .join(versions_df.select(key, *attributes), key)
    )
    return lookup(df, matched_versions_df, [member_id, date_col], "left").select(
        *df.columns, key, *attributes
    )


def repair_history(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Make each member's versions contiguous, ordered by start date and key. Adds `changed`.

    Every version except the last ends the day before the next starts and is inactive. The last is
    made open-ended and active if any of the member's versions was active, and is otherwise unchanged.
    """
    member_window = Window.partitionBy(dimension.member_id)
    daily_df = (
        versions_df.groupBy(dimension.member_id, "valid_from")
        .agg(
            F.max(dimension.key).alias("_last_key"),
            F.max("is_active").alias("_any_active"),
        )
        .withColumns(
            {
                "_any_active": F.max("_any_active").over(member_window),
                "_next_day": F.lead("valid_from").over(
                    member_window.orderBy("valid_from")
                ),
            }
        )
    )
    is_last_of_day = F.col(dimension.key) == F.col("_last_key")
    next_start = F.when(is_last_of_day, F.col("_next_day")).otherwise(
        F.col("valid_from")
    )
    repaired_df = update_where(
        lookup(versions_df, daily_df, [dimension.member_id, "valid_from"]),
        next_start.isNotNull() | F.col("_any_active"),
        {"valid_to": F.date_sub(next_start, 1), "is_active": next_start.isNull()},
    )
    return repaired_df.select(*versions_df.columns, "changed")


def count_history_errors(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the versions and each type of inconsistency per member.

    Overlaps and gaps are counted between consecutive non-empty versions, by start date and key.
    """
    member_id = dimension.member_id
    is_non_empty = ~_is_empty_range()
    last_end = F.max_by(
        F.struct("valid_to"), F.when(is_non_empty, F.col(dimension.key))
    )
    daily_df = versions_df.groupBy(member_id, "valid_from").agg(
        F.count("*").alias("versions"),
        F.count_if("is_active").alias("active_versions"),
        F.count_if(F.col("is_active") == F.col("valid_to").isNotNull()).alias(
            "flag_conflicts"
        ),
        F.count_if(~is_non_empty).alias("empty_ranges"),
        F.count_if(is_non_empty).alias("_filled"),
        last_end.getField("valid_to").alias("_end"),
    )

    has_range = F.col("_filled") > 0
    # Sort days with only empty versions first, so they never follow a day with a non-empty range.
    member_window = Window.partitionBy(member_id).orderBy(has_range, "valid_from")
    next_start = F.when(has_range, F.lead("valid_from").over(member_window))
    days_to_next = F.datediff("_next_start", "_end")
    overlaps_next = F.col("_next_start").isNotNull() & ~is_true(days_to_next > 0)
    # Versions that start on the same day always overlap.
    same_day_overlaps = F.greatest(F.col("_filled") - 1, F.lit(0))

    count_cols = ("versions", "active_versions", "flag_conflicts", "empty_ranges")
    return (
        daily_df.withColumn("_next_start", next_start)
        .groupBy(member_id)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            (F.sum(same_day_overlaps) + F.count_if(overlaps_next)).alias(
                "overlap_count"
            ),
            F.count_if(days_to_next > 1).alias("gap_count"),
        )
    )


def _is_empty_range() -> Column:
    return is_true(F.col("valid_to") < F.col("valid_from"))


def _block_index(day_offset: Column, shift: Column) -> Column:
    return F.call_function("shiftright", day_offset, shift)


def _split_into_blocks(ranges_df: DataFrame) -> DataFrame:
    """Return one row per `_block` of size 2 ** `_shift` that fits in a range while its parent block
    does not. Only the few blocks at either end of the range can qualify."""

    def get_block_bounds(shift: Column) -> tuple[Column, Column]:
        return -_block_index(-F.col("_start"), shift), _block_index(
            F.col("_stop"), shift
        )

    def is_within_range(block: Column, shift: Column) -> Column:
        start, stop = get_block_bounds(shift)
        return (start <= block) & (block < stop)

    block = F.col("_block")
    shift = F.col("_shift")
    step = F.col("_step")
    start, stop = get_block_bounds(shift)
    max_edge_blocks = (1 << BLOCK_BITS) - 1
    return (
        ranges_df.filter(start < stop)
        .withColumn(
            "_step", F.explode(F.lit(list(range(-max_edge_blocks, max_edge_blocks))))
        )
        .withColumn("_block", F.when(step < 0, stop).otherwise(start) + step)
        .filter(is_within_range(block, shift))
        .filter(~is_within_range(F.shiftright(block, BLOCK_BITS), shift + BLOCK_BITS))
    )
