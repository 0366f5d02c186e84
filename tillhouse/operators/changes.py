"""Updates, deletes and upserts as DataFrame transformations that return a table's new contents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, is_distinct_from, is_true
from tillhouse.functions.money import money_sum
from tillhouse.model.table import BOOLEAN, Field
from tillhouse.operators.picking import latest_per_key

DELETED = "deleted"
BLOCKED = "blocked"
# Flags changed rows in the files an update writes. Hidden when reading with the base table schema.
CHANGED = Field("changed", BOOLEAN)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` where `condition` is true, and flag rows that now differ as `changed`.

    The condition and all assignments are evaluated against the row before the update.
    """
    updated_cols = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    is_changed = is_true(condition) & any_of(
        is_distinct_from(name, value) for name, value in assignments.items()
    )
    return df.withColumns({**updated_cols, "changed": is_changed})


def update_from(
    target_df: DataFrame, updates_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns`, even with null, from `updates_df`, which must be unique on `key`.

    Updates with unmatched keys are ignored. Adds `changed` as `update_where` does.
    """
    source_df = updates_df.select(key, F.struct(*columns).alias("_update"))
    update = F.col("_update")
    joined_df = target_df.join(source_df, key, "left")
    assignments = {name: update.getField(name) for name in columns}
    return update_where(joined_df, update.isNotNull(), assignments).drop("_update")


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where `condition` is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def check_delete_restrictions(
    candidates_df: DataFrame, children_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Add each candidate's child row count and `outcome`. Any child row blocks the delete."""
    child_counts_df = children_df.groupBy(key).agg(F.count("*").alias(count_col))
    return candidates_df.join(child_counts_df, key, "left").withColumns(
        {
            count_col: F.coalesce(count_col, F.lit(0)),
            "outcome": F.when(F.col(count_col).isNull(), DELETED).otherwise(BLOCKED),
        }
    )


def apply_deletions(
    target_df: DataFrame, outcomes_df: DataFrame, key: str
) -> DataFrame:
    """Remove the rows that `check_delete_restrictions` marked as deleted."""
    return target_df.join(
        outcomes_df.filter(F.col("outcome") == DELETED), key, "left_anti"
    )


def upsert_latest(
    target_df: DataFrame, changes_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest record per key, so that late-arriving changes never overwrite newer data.

    `target_df` must be unique on `key`. Nulls in `order_by` sort as oldest. Unchanged rows are not
    shuffled, as long as the set of changed keys is small enough for Spark to broadcast.
    """
    changed_keys_df = changes_df.select(key).distinct()
    candidates_df = target_df.join(changed_keys_df, key, "left_semi").unionByName(
        changes_df
    )
    latest_df = latest_per_key(candidates_df, key, order_by)
    return target_df.join(changed_keys_df, key, "left_anti").unionByName(latest_df)


def summarize_table_change(
    name: str, before_df: DataFrame, after_df: DataFrame, amount: Column | None
) -> DataFrame:
    """Return one row with the row counts before and after a change, and the new sum of `amount`."""
    return after_df.agg(
        F.lit(name).alias("table_name"),
        before_df.agg(F.count("*")).scalar().alias("rows_before"),
        F.count("*").alias("rows_after"),
        money_sum(F.lit(None) if amount is None else amount).alias("amount_after"),
    )
