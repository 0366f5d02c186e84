"""Entry points for the warehouse jobs.

Jobs read the shop tables and change feeds from `source` and write the warehouse to `target`.
Persistent tables missing from the target are read from `source`, which is never modified, and are
written to the target only if the job changes them. Without a target, a job performs a dry run in a
new scratch directory. Loads record their row counts in the target's `run_log` table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import CALENDAR_PERIOD, REPORTING_YEAR, RUN_DATE
from tillhouse.functions.dates import Period, date_literal
from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.model.feeds import CUSTOMER_CHANGES, PRODUCT_CHANGES
from tillhouse.model.shop import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_TABLES,
    ORDERS,
    SHOP_TABLES,
)
from tillhouse.model.table import Table
from tillhouse.model.warehouse import (
    CUSTOMER_DIMENSION,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_SALES,
    PRODUCT_DIMENSION,
    PERSISTENT_TABLES,
    STG_ORDERS,
    STG_SALES,
)
from tillhouse.operators.changes import CHANGED, summarize_table_change
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ordering import with_surrogate_keys
from tillhouse.operators.versions import MergePolicy
from tillhouse.plans.run_log import RUN_LOG, RunLog
from tillhouse.plans.warehouse import (
    corrections,
    dimensions,
    facts,
    load,
    staging,
    summaries,
)
from tillhouse.plans.warehouse.calendar import build_calendar, get_order_date_range
from tillhouse.sources.database import Database, create_empty_df, read_tables
from tillhouse.sources.scratch import temporary_pins

FIFTH_OF_JANUARY = date(REPORTING_YEAR, 1, 5)
TENTH_OF_JANUARY = date(REPORTING_YEAR, 1, 10)


# End-to-end loads


def warehouse_first_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    calendar: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Build the star schema from the shop tables and return the facts with their dimensions."""
    shop = Database(spark, source)
    warehouse = shop.open_target(target, SHOP_TABLES)
    load.load_warehouse(shop, warehouse, run_date, calendar)
    return summaries.join_dimension_versions(
        warehouse.read(FACT_SALES), warehouse
    ).select(
        "sale_key",
        "order_id",
        "date_key",
        "customer_id",
        "customer_name",
        "city",
        "state_code",
        "product_id",
        "product_name",
        "category_name",
        F.col("price").alias("list_price"),
        "quantity",
        "amount",
    )


def warehouse_incremental_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    calendar: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Load new members and sales into an existing warehouse and return the new facts."""
    shop = Database(spark, source)
    warehouse = shop.open_target(target, (*SHOP_TABLES, *PERSISTENT_TABLES))
    result = load.load_warehouse(shop, warehouse, run_date, calendar)
    return summaries.join_dimension_versions(result.new_facts, warehouse).select(
        "sale_key",
        "order_id",
        "date_key",
        "customer_id",
        "customer_valid_from",
        "product_id",
        "product_valid_from",
        "quantity",
        "amount",
    )


def warehouse_load_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    calendar: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Simulate a failure just before the fact commit, restart the load and report row counts."""
    shop = Database(spark, source)
    interrupted = shop.open_target(target, SHOP_TABLES, copies=PERSISTENT_TABLES)
    load.prepare_warehouse(interrupted, calendar)
    before = {
        table: interrupted.read(table) for table in (STG_SALES, *PERSISTENT_TABLES)
    }
    staged = staging.stage_sales(shop, interrupted)
    dimensions.add_staged_members(interrupted, run_date)
    uncommitted_txn = interrupted.begin()
    with temporary_pins():
        facts.load_lines(uncommitted_txn, staged)

    restarted = Database(spark, interrupted.folder.uri)
    load.load_staged(restarted, run_date)
    amounts = {STG_SALES: F.col("amount"), FACT_SALES: F.col("amount")}
    return union_by_name(
        summarize_table_change(
            table.name, before_df, restarted.read(table), amounts.get(table)
        )
        for table, before_df in before.items()
    )


def warehouse_refresh_after_repricing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    calendar: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Run the nightly refresh: apply SCD2 price changes, load new sales, summarize by product."""
    shop = Database(spark, source)
    warehouse = shop.open_target(
        target, (*SHOP_TABLES, *PERSISTENT_TABLES, PRODUCT_CHANGES)
    )
    feed = shop.read(PRODUCT_CHANGES)
    dimensions.merge_feed(
        warehouse, PRODUCT_DIMENSION, feed, dimensions.SCD2_PRICE_POLICY, run_date
    )
    result = load.load_warehouse(shop, warehouse, run_date, calendar)
    return summaries.summarize_by_product(warehouse, result.new_facts)


def warehouse_retry_unloaded(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_first: bool = True,
    run_date: date = RUN_DATE,
    calendar: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Extend the calendar and retry quarantined lines. Reads shop tables only if `load_first`."""
    shop = Database(spark, source)
    if load_first:
        warehouse = shop.open_target(target, (*SHOP_TABLES, *PERSISTENT_TABLES))
        load.load_warehouse(shop, warehouse, run_date, calendar)
    else:
        modified_tables = (DIM_DATE, FACT_SALES, facts.UNLOADED_LINES)
        warehouse = shop.open_target(
            target, (DIM_CUSTOMER, DIM_PRODUCT), copies=modified_tables
        )
    id_columns = ("item_id", "order_id", "customer_id", "product_id", "date_key")
    return load.retry_unloaded(warehouse).select(
        *id_columns, "quantity", "amount", "outcome", "sale_key"
    )


def warehouse_post_corrections(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append offsetting entries for sales cancelled, edited or duplicated after loading."""
    shop = Database(spark, source)
    warehouse = shop.open_target(
        target, (*ORDER_TABLES, DIM_PRODUCT), copies=[FACT_SALES]
    )
    return corrections.post_corrections(shop, warehouse)


def nightly_run_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    calendar: Period = CALENDAR_PERIOD,
    limit_days: int = 30,
    runs: int = 2,
) -> DataFrame:
    """Cancel stale orders, stage, load and return the run log. Reruns should be idempotent."""
    source_db = Database(spark, source)
    existing_staging = [STG_ORDERS] if source_db.holds(STG_ORDERS) else []
    database = source_db.open_target(
        target, SHOP_TABLES, copies=(*PERSISTENT_TABLES, *existing_staging)
    )
    for _ in range(runs):
        load.run_nightly(database, run_date, calendar, limit_days)
    database.create(RUN_LOG)
    return database.read(RUN_LOG).filter(F.col("job") == load.NIGHTLY).drop("job")


# Individual load steps


def build_date_dimension(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Rebuild the calendar for `period`, defaulting to the full years spanned by the orders."""
    shop = Database(spark, source)
    if period is None and (date_range := get_order_date_range(shop.read(ORDERS))):
        period = date_range.whole_years()
    days = build_calendar(spark, period) if period else create_empty_df(spark, DIM_DATE)
    return shop.open_target(target, [ORDERS]).replace(DIM_DATE, days)


def stage_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the staging table with all delivered lines, denormalized for downstream steps."""
    shop = Database(spark, source)
    warehouse = shop.open_target(target, SHOP_TABLES)
    staged = staging.stage_sales(shop, warehouse)
    RunLog(warehouse, "stage_sales").record({STG_SALES: staged})
    return staged.drop("item_id")


def load_dimension_members(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Stage sales and insert a version for each staged customer or product with no active one."""
    shop = Database(spark, source)
    warehouse = _open_dimension_target(
        shop, target, SHOP_TABLES, (DIM_CUSTOMER, DIM_PRODUCT)
    )
    staging.stage_sales(shop, warehouse)
    added = dimensions.add_staged_members(warehouse, run_date)
    added_by_table = {
        dimension.table: versions for dimension, versions in added.items()
    }
    RunLog(warehouse, "load_dimension_members").record(added_by_table)
    return summaries.summarize_added_members(added)


def load_fact(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    calendar: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Load facts against the existing dimension members and return the outcome of every line."""
    shop = Database(spark, source)
    reads = (*SHOP_TABLES, DIM_CUSTOMER, DIM_PRODUCT)
    warehouse = shop.open_target(target, reads, copies=[FACT_SALES])
    load.prepare_warehouse(warehouse, calendar)
    staged = staging.stage_sales(shop, warehouse)
    with warehouse.begin() as txn:
        result = facts.load_lines(txn, staged, report_loaded=True)
    RunLog(warehouse, "load_fact").record(result.written)
    return result.outcomes.drop("customer_id", "product_id", "order_date")


def assign_surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Preview sale keys for all order lines in `item_id` order, above the highest existing key."""
    items, existing_facts = read_tables(spark, source, ORDER_ITEMS, FACT_SALES)
    return with_surrogate_keys(
        items.select("item_id"), ["item_id"], FACT_SALES.key, existing_facts
    )


# Order staging


def load_orders_for_date(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: tuple[date, ...] = (FIFTH_OF_JANUARY, TENTH_OF_JANUARY, FIFTH_OF_JANUARY),
) -> DataFrame:
    """Stage the orders for each of `days` in turn and report staging totals after each load."""
    if not days:
        raise ValueError("name at least one day to load")
    shop = Database(spark, source)
    warehouse = shop.open_target(target, (ORDERS, CUSTOMERS))
    reports = []
    for call_no, day in enumerate(days, start=1):
        inserted_count = staging.stage_orders(shop, warehouse, Period.day(day)).count()
        reports.append(
            warehouse.read(STG_ORDERS).agg(
                F.lit(call_no).alias("call_no"),
                date_literal(day).alias("load_date"),
                F.lit(inserted_count).cast("long").alias("inserted_rows"),
                F.count("*").alias("staged_rows"),
                coalesce_zero(money_sum("total")).alias("staged_total"),
            )
        )
    return union_by_name(reports)


def backfill_order_staging(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period | None = None,
    daily_loads: tuple[date, ...] = (FIFTH_OF_JANUARY, TENTH_OF_JANUARY),
) -> DataFrame:
    """Run the given daily loads, then backfill missing orders for `period` (default: all dates)."""
    shop = Database(spark, source)
    warehouse = shop.open_target(target, (ORDERS, CUSTOMERS))
    warehouse.create(STG_ORDERS)
    for day in daily_loads:
        staging.stage_orders(shop, warehouse, Period.day(day))
    if period := period or get_order_date_range(shop.read(ORDERS)):
        staging.stage_orders(shop, warehouse, period, backfill=True)
    return warehouse.read(STG_ORDERS)


# Dimension maintenance


def merge_customer_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert the customer feed into the dimension: overwrite addresses and insert new customers."""
    return _merge_customer_feed(
        spark, source, target, dimensions.UPSERT_ADDRESSES_POLICY, run_date
    )


def scd1_correct_names(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite names on active customer versions (SCD1), since typo fixes need no history."""
    return _merge_customer_feed(
        spark, source, target, dimensions.UPDATE_NAMES_POLICY, RUN_DATE
    )


def scd2_new_customer_versions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Add an SCD2 version for every customer in the feed so existing facts keep the old address."""
    return _merge_customer_feed(
        spark, source, target, dimensions.SCD2_ALL_CHANGES_POLICY, run_date
    )


def scd_mixed_customer_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Apply the customer feed using SCD2 for address changes and SCD1 for name changes."""
    return _merge_customer_feed(
        spark, source, target, dimensions.SCD2_ADDRESS_POLICY, run_date
    )


def merge_deactivate_missing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert the shop's customers with their current addresses and deactivate all others."""
    shop = Database(spark, source)
    warehouse = _open_dimension_target(shop, target, (DIM_CUSTOMER, CUSTOMERS))
    return dimensions.merge_batch(
        warehouse,
        CUSTOMER_DIMENSION,
        shop.read(CUSTOMERS),
        dimensions.SYNC_CUSTOMERS_POLICY,
        run_date,
    )


def merge_delete_missing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the versions of customers missing from the shop, except those referenced by facts."""
    shop = Database(spark, source)
    warehouse = shop.open_target(target, (DIM_CUSTOMER, FACT_SALES, CUSTOMERS))
    return dimensions.delete_absent_members(
        warehouse, CUSTOMER_DIMENSION, shop.read(CUSTOMERS)
    )


def scd2_product_prices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Apply the product feed, creating an SCD2 version for each product whose price changed."""
    shop = Database(spark, source)
    warehouse = _open_dimension_target(shop, target, (DIM_PRODUCT, PRODUCT_CHANGES))
    feed = shop.read(PRODUCT_CHANGES)
    dimensions.merge_feed(
        warehouse, PRODUCT_DIMENSION, feed, dimensions.SCD2_PRICE_POLICY, run_date
    )
    label = F.when(F.col("valid_to").isNull(), "current").otherwise("historical")
    return warehouse.read(DIM_PRODUCT).withColumn("version_label", label)


def outdated_product_prices(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Preview a repricing: return the active product versions whose price differs from the feed."""
    versions = Database(spark, warehouse or source).read(DIM_PRODUCT)
    feed = Database(spark, source).read(PRODUCT_CHANGES)
    tracked_columns = dimensions.SCD2_PRICE_POLICY.track
    return dimensions.find_outdated_versions(
        versions, feed, PRODUCT_DIMENSION, tracked_columns
    )


def scd2_replay_price_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the product dimension by replaying the full feed as daily SCD2 price changes."""
    shop = Database(spark, source)
    feed = shop.read(PRODUCT_CHANGES)
    tracked_columns = dimensions.SCD2_PRICE_POLICY.track
    warehouse = _open_dimension_target(shop, target, [PRODUCT_CHANGES])
    rebuilt = dimensions.rebuild_from_feed(
        warehouse, PRODUCT_DIMENSION, feed, tracked_columns
    )
    return rebuilt.select(
        "product_id",
        "valid_from",
        "valid_to",
        *PRODUCT_DIMENSION.attributes,
        "is_active",
    )


def repair_dimension_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Repair both dimensions so that versions are consecutive and only the latest can be active."""
    warehouse = Database(spark, source).open_target(target, (DIM_CUSTOMER, DIM_PRODUCT))
    dimensions.repair_version_ranges(warehouse)
    repaired = {
        dimension: warehouse.read(dimension.table.extended(CHANGED))
        for dimension in DIMENSIONS
    }
    return summaries.union_dimension_versions(repaired).select(
        "dimension",
        "surrogate_key",
        "source_id",
        "valid_from",
        "valid_to",
        "is_active",
        "changed",
    )


def _merge_customer_feed(
    spark: SparkSession,
    source: str,
    target: str | None,
    policy: MergePolicy,
    run_date: date,
) -> DataFrame:
    shop = Database(spark, source)
    warehouse = _open_dimension_target(shop, target, (DIM_CUSTOMER, CUSTOMER_CHANGES))
    feed = shop.read(CUSTOMER_CHANGES)
    return dimensions.merge_feed(warehouse, CUSTOMER_DIMENSION, feed, policy, run_date)


def _open_dimension_target(
    shop: Database,
    target: str | None,
    reads: Sequence[Table],
    copies: Sequence[Table] = (),
) -> Database:
    """Open a target that can read the source's facts, so new keys exceed those they reference."""
    fact_tables = [FACT_SALES] if shop.holds(FACT_SALES) else []
    return shop.open_target(target, [*reads, *fact_tables], copies)
