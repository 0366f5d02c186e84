"""Merge changes into a slowly changing dimension (SCD).

Existing history is not assumed to be consistent: a member may have no active version, or several.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, is_distinct_from, first_matching_label
from tillhouse.functions.dates import date_literal
from tillhouse.model.warehouse import Dimension
from tillhouse.operators.joins import find_unreferenced_parents, lookup, union_by_name
from tillhouse.operators.ordering import with_surrogate_keys

UNCHANGED = "unchanged"
UPDATED = "updated"
CLOSED = "closed"
DEACTIVATED = "deactivated"
INSERTED = "inserted"
OPENED = "opened"


@dataclass(frozen=True)
class MergePolicy:
    """Options for merging a batch into the active versions of a dimension.

    overwrite: attributes to update in place (SCD Type 1).
    track: attributes whose changes close the current version so a new one opens (SCD Type 2).
    always_close: close the active versions of every member in the batch, even if unchanged.
    add_missing: insert a version for batch members left without an active one.
    deactivate_absent: treat the batch as a full snapshot and deactivate members missing from it.
    """

    overwrite: tuple[str, ...] = ()
    track: tuple[str, ...] = ()
    always_close: bool = False
    add_missing: bool = True
    deactivate_absent: bool = False

    @property
    def keeps_history(self) -> bool:
        return self.always_close or bool(self.track)


def get_active_keys(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member's active surrogate key, using the highest if several are active."""
    active_df = versions_df.filter("is_active")
    return active_df.groupBy(dimension.member_id).agg(
        F.max(dimension.key).alias(dimension.key)
    )


def create_missing_versions(
    versions_df: DataFrame,
    members_df: DataFrame,
    dimension: Dimension,
    run_date: date,
    facts_df: DataFrame | None = None,
) -> DataFrame:
    """Create a version for each member that has no active one.

    `members_df` must have one row per member. New surrogate keys also exceed those in `facts_df`,
    so an orphaned fact is never linked to an unrelated new member.
    """
    missing_df = find_unreferenced_parents(
        members_df, versions_df.filter("is_active"), dimension.member_id
    )
    return _create_versions(missing_df, dimension, run_date, versions_df, facts_df)


def merge_versions(
    versions_df: DataFrame,
    batch_df: DataFrame,
    dimension: Dimension,
    policy: MergePolicy,
    run_date: date,
    facts_df: DataFrame | None = None,
) -> DataFrame:
    """Merge a batch into the dimension and return all versions with their merge `action`.

    `batch_df` must have one row per member. Existing versions keep their surrogate keys, and new
    keys are assigned as in `create_missing_versions`. A closed version ends the day before
    `run_date`. It is retained even if it started on `run_date`, as facts may already reference it.
    """
    incoming_df = batch_df.select(
        dimension.member_id, F.struct(*dimension.attributes).alias("_new")
    )
    classified_df = lookup(
        versions_df, incoming_df, dimension.member_id, "left"
    ).withColumn("action", _merge_action(policy))

    def update_on_action(action: str, name: str, value: Column) -> Column:
        return F.when(F.col("action") == action, value).otherwise(F.col(name))

    merged_df = classified_df.withColumns(
        {
            **{
                name: update_on_action(UPDATED, name, F.col(f"_new.{name}"))
                for name in policy.overwrite
            },
            "valid_to": update_on_action(
                CLOSED, "valid_to", date_literal(run_date - timedelta(days=1))
            ),
            "is_active": F.col("is_active")
            & ~F.col("action").isin(CLOSED, DEACTIVATED),
        }
    )
    existing_df = merged_df.select(*dimension.table.columns, "action")
    if not policy.add_missing:
        return existing_df

    still_active_df = merged_df.filter(F.col("is_active") & F.col("_new").isNotNull())
    missing_df = find_unreferenced_parents(
        batch_df, still_active_df, dimension.member_id
    )
    new_versions_df = _create_versions(
        missing_df, dimension, run_date, versions_df, facts_df
    )
    action = OPENED if policy.keeps_history else INSERTED
    return existing_df.unionByName(new_versions_df.withColumn("action", F.lit(action)))


def _merge_action(policy: MergePolicy) -> Column:
    def has_changed(attributes: tuple[str, ...]) -> Column:
        return any_of(is_distinct_from(name, f"_new.{name}") for name in attributes)

    is_active = F.col("is_active")
    in_batch = F.col("_new").isNotNull()
    return first_matching_label(
        {
            CLOSED: is_active
            & in_batch
            & (F.lit(policy.always_close) | has_changed(policy.track)),
            UPDATED: is_active & in_batch & has_changed(policy.overwrite),
            DEACTIVATED: is_active & ~in_batch & F.lit(policy.deactivate_absent),
        },
        otherwise=UNCHANGED,
    )


def _create_versions(
    members_df: DataFrame,
    dimension: Dimension,
    run_date: date,
    *key_sources: DataFrame | None,
) -> DataFrame:
    used_keys_df = union_by_name(
        df.select(dimension.key) for df in key_sources if df is not None
    )
    members_df = members_df.select(dimension.member_id, *dimension.attributes)
    keyed_df = with_surrogate_keys(
        members_df, [dimension.member_id], dimension.key, used_keys_df
    )
    return dimension.table.conform(
        keyed_df.withColumn("valid_from", date_literal(run_date))
    )
