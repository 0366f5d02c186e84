"""Entry points for the data quality checks. All run read-only against the database at `source`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import CALENDAR_PERIOD
from tillhouse.functions.dates import Period
from tillhouse.model.feeds import (
    CUSTOMER_CHANGES,
    INSERT_REQUESTS,
    PRODUCT_CHANGES,
    SALE_REQUESTS,
)
from tillhouse.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, SHOP_TABLES
from tillhouse.model.table import Table
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIMENSIONS
from tillhouse.operators.joins import shuffled, union_by_name
from tillhouse.operators.rules import RuleSet
from tillhouse.plans.constraints import (
    DECLARED_RULES,
    SHOP_FOREIGN_KEYS,
    WAREHOUSE_FOREIGN_KEYS,
    CustomRule,
    load_active_rules,
    with_custom_rules,
)
from tillhouse.plans.quality import checks, profiles
from tillhouse.plans.reports.star import read_facts
from tillhouse.plans.shop.requests import TARGET_TABLES
from tillhouse.plans.warehouse.calendar import build_calendar
from tillhouse.plans.warehouse.staging import get_delivered_lines
from tillhouse.sources.database import Database, read_tables
from tillhouse.sources.sizing import run_in_small_tasks


def audit_constraints(
    spark: SparkSession,
    source: str,
    skip: tuple[str, ...] = (),
    enforce: tuple[str, ...] = (),
    rules: tuple[CustomRule, ...] = (),
) -> DataFrame:
    """Report violations for each shop constraint. Raise if a rule named in `enforce` is violated."""
    shop = Database(spark, source)
    rule_set = with_custom_rules(DECLARED_RULES, [*load_active_rules(shop), *rules])
    RuleSet(rule_set[name] for name in enforce).require(shop.read)
    return rule_set.drop(*skip).audit(shop.read).drop("rule_name")


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find requested primary keys that are null, duplicated or already present, before loading."""
    shop = Database(spark, source)
    requests = shop.read(INSERT_REQUESTS)
    return union_by_name(
        checks.find_key_conflicts(requests, table, shop.read(table))
        for table in TARGET_TABLES
    )


def check_unique_email(spark: SparkSession, source: str) -> DataFrame:
    """Find customers with a duplicate email address, treating nulls as equal."""
    return checks.find_duplicate_emails(Database(spark, source).read(CUSTOMERS))


def check_required_columns(spark: SparkSession, source: str) -> DataFrame:
    """Find nulls in required request columns before loading, and report whether a default applies."""
    requests = Database(spark, source).read(INSERT_REQUESTS)
    return union_by_name(
        checks.find_missing_values(requests, table) for table in TARGET_TABLES
    )


def check_value_rules(spark: SparkSession, source: str) -> DataFrame:
    """Find invalid prices, quantities, stock, totals, statuses and states in tables and feeds."""
    shop = Database(spark, source)

    def find_violations(*tables: Table) -> DataFrame:
        return union_by_name(
            checks.find_domain_violations(shop.read(table), table) for table in tables
        )

    # Deduplicate because feeds can deliver the same row more than once.
    feed_violations = find_violations(
        CUSTOMER_CHANGES, PRODUCT_CHANGES, SALE_REQUESTS
    ).distinct()
    return find_violations(*TARGET_TABLES).unionByName(feed_violations)


def check_foreign_keys(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    calendar: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Find shop and fact rows that reference a missing parent row, dimension version or date."""
    shop = Database(spark, source)
    warehouse_db = Database(spark, warehouse or source)

    def read_warehouse_table(table: Table) -> DataFrame:
        if table == DIM_DATE and not warehouse_db.exists(table):
            return build_calendar(spark, calendar)
        return warehouse_db.read(table)

    return checks.find_foreign_key_violations(SHOP_FOREIGN_KEYS, shop.read).unionByName(
        checks.find_foreign_key_violations(WAREHOUSE_FOREIGN_KEYS, read_warehouse_table)
    )


def check_dimension_versions(spark: SparkSession, source: str) -> DataFrame:
    """Find customers and products whose SCD Type 2 history has gaps, overlaps or inconsistencies."""
    warehouse = Database(spark, source)
    return union_by_name(
        checks.find_inconsistent_histories(warehouse.read(dimension.table), dimension)
        for dimension in DIMENSIONS
    )


def check_order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each billed total with the sum of its lines, including ids found in only one table."""
    return checks.reconcile_order_totals(
        *read_tables(spark, source, ORDER_ITEMS, ORDERS)
    )


def check_fact_sales(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Find missing, stale, duplicated or modified sales in the fact table, optionally within `period`."""

    def reconcile(session: SparkSession) -> DataFrame:
        shop = Database(session, source)
        warehouse_db = Database(session, warehouse or source)
        lines = get_delivered_lines(shop)
        if period:
            lines = lines.filter(period.contains("order_date"))
        dimension_dfs = map(shuffled, warehouse_db.read_each(DIM_CUSTOMER, DIM_PRODUCT))
        return checks.reconcile_facts_with_lines(
            lines, read_facts(warehouse_db, period), *dimension_dfs
        )

    items = Database(spark, source).read(ORDER_ITEMS)
    facts = read_facts(Database(spark, warehouse or source), period)
    return run_in_small_tasks(spark, items.count() + facts.count(), reconcile)


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Build a data dictionary of the shop tables, with schema metadata and statistics per column."""
    shop = Database(spark, source)
    return union_by_name(
        profiles.describe(shop.read(table), table) for table in SHOP_TABLES
    )
