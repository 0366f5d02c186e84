"""Synchronize the customer and product dimensions with the shop."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, is_distinct_from
from tillhouse.model.feeds import CHANGE_ORDER
from tillhouse.model.shop import ADDRESS
from tillhouse.model.table import TEXT, Field
from tillhouse.model.warehouse import DIMENSIONS, FACT_SALES, STG_SALES, Dimension
from tillhouse.operators.changes import (
    CHANGED,
    apply_deletions,
    check_delete_restrictions,
)
from tillhouse.operators.history import repair_history, replay_history
from tillhouse.operators.joins import flag_possible_matches
from tillhouse.operators.ordering import with_surrogate_keys
from tillhouse.operators.versions import (
    MergePolicy,
    merge_versions,
    create_missing_versions,
)
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.views import get_latest_changes
from tillhouse.sources.database import Database, Snapshot, Transaction, create_empty_df
from tillhouse.sources.scratch import pin, temporary_pins
from tillhouse.sources.threads import run_concurrently

NAME_COLUMNS = ("customer_name",)

UPSERT_ADDRESSES_POLICY = MergePolicy(overwrite=ADDRESS)
SYNC_CUSTOMERS_POLICY = MergePolicy(overwrite=ADDRESS, deactivate_absent=True)
UPDATE_NAMES_POLICY = MergePolicy(overwrite=NAME_COLUMNS, add_missing=False)
SCD2_ALL_CHANGES_POLICY = MergePolicy(always_close=True)
SCD2_ADDRESS_POLICY = MergePolicy(overwrite=NAME_COLUMNS, track=ADDRESS)
SCD2_PRICE_POLICY = MergePolicy(track=("price",))


@temporary_pins()
def add_staged_members(
    warehouse: Database, run_date: date
) -> dict[Dimension, DataFrame]:
    """Insert and return versions for staged customers and products with no active version."""
    staged = warehouse.read(STG_SALES).withColumnRenamed("list_price", "price")

    def append_missing_versions(dimension: Dimension, txn: Transaction) -> DataFrame:
        versions = txn.read(dimension.table)
        members = _find_candidate_members(staged, versions, dimension)
        new_versions = create_missing_versions(
            versions, members, dimension, run_date, _read_facts(txn)
        )
        return txn.append(dimension.table, new_versions)

    with warehouse.begin() as txn:
        steps = (
            partial(append_missing_versions, dimension, txn) for dimension in DIMENSIONS
        )
        return dict(
            zip(DIMENSIONS, run_concurrently(warehouse.spark, *steps), strict=True)
        )


@temporary_pins()
def merge_batch(
    warehouse: Database,
    dimension: Dimension,
    batch: DataFrame,
    policy: MergePolicy,
    run_date: date,
) -> DataFrame:
    """Atomically merge a batch with one row per member into a dimension table.

    Returns the stored dimension. Its files also record the `action` applied to each version.
    """
    versions = warehouse.read(dimension.table)
    merged = merge_versions(
        versions, batch, dimension, policy, run_date, _read_facts(warehouse)
    )
    return warehouse.replace(dimension.table.extended(Field("action", TEXT)), merged)


@temporary_pins()
def merge_feed(
    warehouse: Database,
    dimension: Dimension,
    feed: DataFrame,
    policy: MergePolicy,
    run_date: date,
) -> DataFrame:
    """Deduplicate a change feed to the latest row per member and apply it with `merge_batch`."""
    batch = pin(get_latest_changes(feed, dimension.member_id))
    return merge_batch(warehouse, dimension, batch, policy, run_date)


def find_outdated_versions(
    versions: DataFrame, feed: DataFrame, dimension: Dimension, track: Sequence[str]
) -> DataFrame:
    """Return the active versions a merge would close because the feed changes a `track` column."""
    active = versions.filter("is_active").alias("stored")
    batch = get_latest_changes(feed, dimension.member_id).alias("incoming")
    same_member = F.col(f"stored.{dimension.member_id}").eqNullSafe(
        F.col(f"incoming.{dimension.member_id}")
    )
    has_changed = any_of(
        is_distinct_from(f"stored.{name}", f"incoming.{name}") for name in track
    )
    return active.join(batch, same_member & has_changed, "left_semi")


def delete_absent_members(
    warehouse: Database, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Delete the versions of members absent from `members`, except those referenced by facts.

    Returns every version of an absent member with its `fact_rows` and `outcome`.
    """
    versions, facts = warehouse.read_each(dimension.table, FACT_SALES)
    unmatched = versions.join(members, dimension.member_id, "left_anti")
    candidates = unmatched.select(dimension.key, dimension.member_id)
    outcomes = pin(
        check_delete_restrictions(candidates, facts, dimension.key, "fact_rows")
    )
    warehouse.replace(
        dimension.table, apply_deletions(versions, outcomes, dimension.key)
    )
    return outcomes


@temporary_pins()
def rebuild_from_feed(
    warehouse: Database, dimension: Dimension, feed: DataFrame, track: Sequence[str]
) -> DataFrame:
    """Rebuild a dimension from its full change feed, assigning new surrogate keys.

    Raises ValueError if the warehouse stores its own facts. New keys start above those referenced
    by any facts it may still inherit from its source.
    """
    if warehouse.holds(FACT_SALES) and not warehouse.read(FACT_SALES).isEmpty():
        raise ValueError(f"facts point to the present keys of {dimension.table.name}")
    versions = replay_history(feed, dimension, track, CHANGE_ORDER)
    sort_columns = [dimension.member_id, "valid_from"]
    keyed = with_surrogate_keys(
        versions, sort_columns, dimension.key, _read_facts(warehouse)
    )
    return warehouse.replace(dimension.table, keyed)


def repair_version_ranges(warehouse: Database) -> dict[str, int]:
    """Repair both dimensions' validity ranges in one commit, preserving keys and attributes.

    Returns the number of changed rows per dimension. The written files flag those rows.
    """

    def repair_dimension(dimension: Dimension, txn: Transaction) -> DataFrame:
        repaired = repair_history(txn.read(dimension.table), dimension)
        return txn.replace(dimension.table.extended(CHANGED), repaired).filter(
            "changed"
        )

    with warehouse.begin() as txn:
        changed = run_concurrently(
            warehouse.spark, *(partial(repair_dimension, d, txn) for d in DIMENSIONS)
        )
    tables = [dimension.table for dimension in DIMENSIONS]
    log_entries = RunLog(warehouse, "repair_histories").record(
        dict(zip(tables, changed, strict=True))
    )
    counts = dict(log_entries.select("table_name", "affected_rows").collect())
    return {dimension.name: counts[dimension.table.name] for dimension in DIMENSIONS}


def _find_candidate_members(
    staged: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return a deduplicated superset of the staged members that have no active version.

    IDs are compared first to avoid shuffling the string attributes of most existing members.
    The pin prevents Spark from pushing a later anti join down to the staged lines, which would
    cause skew by sending all lines for a hot key, such as a best-selling product, to one task.
    """
    id_column = dimension.member_id
    missing_ids = pin(
        staged.select(id_column, F.lit(False).alias("is_active"))
        .union(versions.select(id_column, "is_active").filter("is_active"))
        .groupBy(id_column)
        .agg(F.max("is_active").alias("is_active"))
        .filter(~F.col("is_active"))
    )
    lines = flag_possible_matches(staged, missing_ids, id_column, "may_lack").filter(
        "may_lack"
    )
    return pin(lines.select(id_column, *dimension.attributes).distinct(), dense=True)


def _read_facts(warehouse: Snapshot) -> DataFrame:
    """Read the facts, if any, so that new surrogate keys start above those they reference."""
    if warehouse.exists(FACT_SALES):
        return warehouse.read(FACT_SALES)
    return create_empty_df(warehouse.spark, FACT_SALES)
