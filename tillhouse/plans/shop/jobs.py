"""Entry points for the jobs that modify the shop database.

Jobs read their feeds from `source` and write to the shop at `target`. A table missing from the
target is read from `source`, and is written to the target only if the job modifies it. Pass the
same path for both to update a shop in place. Without a target, a job performs a dry run that writes
only to a new scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import REPORTING_YEAR, RUN_DATE
from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import line_value, coalesce_zero
from tillhouse.model.feeds import CUSTOMER_CHANGES, INSERT_REQUESTS, SALE_REQUESTS
from tillhouse.model.shop import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_TABLES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from tillhouse.operators.changes import summarize_table_change
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.constraints import (
    DOMAINS,
    ENFORCED_RULES,
    CustomRule,
    load_active_rules,
    with_custom_rules,
)
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.shop import (
    custom_rules,
    inserts,
    maintenance,
    order_batches,
    sales,
    setup,
)
from tillhouse.sources.catalog import publish_namespace
from tillhouse.sources.database import Database

# Default rules proposed by `enforce_custom_rules`.
PROPOSED_RULES = (
    CustomRule("valid_state", CUSTOMERS.name, DOMAINS["state_code"]),
    CustomRule("named_customer", CUSTOMERS.name, "customer_name <> ''"),
    CustomRule("stock_floor", PRODUCTS.name, DOMAINS["stock"]),
    CustomRule("named_product", PRODUCTS.name, "product_name <> ''"),
    CustomRule("total_floor", ORDERS.name, DOMAINS["total"]),
    CustomRule("quantity_limit", ORDER_ITEMS.name, "quantity <= 1000"),
)


def shop_setup_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str = "shop",
    rules: tuple[CustomRule, ...] = (),
) -> DataFrame:
    """Rebuild the shop from valid source rows and return input, loaded and rejected row counts."""
    source_db = Database(spark, source)
    shop = source_db.open_target(target, SHOP_TABLES)
    setup.load_shop(
        source_db,
        shop,
        with_custom_rules(ENFORCED_RULES, [*load_active_rules(shop), *rules]),
    )
    publish_namespace(shop, namespace, SHOP_TABLES)
    return setup.summarize_load(source_db, shop)


def enforce_custom_rules(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    add: tuple[CustomRule, ...] = PROPOSED_RULES,
    drop: tuple[str, ...] = ("named_product",),
) -> DataFrame:
    """Add rules that existing rows satisfy, remove those in `drop`, then validate insert requests."""
    source_db = Database(spark, source)
    shop = source_db.open_target(
        target, (*filter(source_db.holds, SHOP_TABLES), INSERT_REQUESTS)
    )
    return custom_rules.enforce_rules(shop, source_db.read(INSERT_REQUESTS), add, drop)


def insert_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert requested customers in arrival order and return the outcome of each request."""
    source_db = Database(spark, source)
    shop = source_db.open_target(target, [INSERT_REQUESTS], copies=[CUSTOMERS])
    return inserts.insert_customers(shop, source_db.read(INSERT_REQUESTS)).select(
        "request_id", "customer_id", "email", _if_inserted("signup_date"), "outcome"
    )


def insert_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert requested products in arrival order and return the outcome of each request."""
    source_db = Database(spark, source)
    shop = source_db.open_target(
        target, (INSERT_REQUESTS, CATEGORIES), copies=[PRODUCTS]
    )
    return inserts.insert_products(shop, source_db.read(INSERT_REQUESTS)).select(
        "request_id",
        "product_id",
        _if_inserted("price"),
        _if_inserted("stock"),
        "outcome",
    )


def commit_order_batches(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert each batch of orders and lines atomically and report which batches were committed."""
    source_db = Database(spark, source)
    shop = source_db.open_target(
        target, (INSERT_REQUESTS, CUSTOMERS, PRODUCTS), copies=ORDER_TABLES
    )
    is_committed = (F.col("outcome") == order_batches.COMMITTED).alias("committed")
    return order_batches.commit_batches(shop, source_db.read(INSERT_REQUESTS)).select(
        "batch_id", is_committed, "order_rows", "line_rows", "batch_total"
    )


def register_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Create an approved single-line order per sale request, or report the rejection reason."""
    source_db = Database(spark, source)
    shop = source_db.open_target(
        target, (SALE_REQUESTS, CUSTOMERS, PRODUCTS), copies=ORDER_TABLES
    )
    with shop.begin() as txn:
        sales.register_sales(txn, source_db.read(SALE_REQUESTS), run_date)
    return shop.read(sales.SALE_JOURNAL).select(
        "request_id", "order_id", "outcome", "item_id", "order_date", "status", "total"
    )


def cancel_stale_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    limit_days: int = 30,
) -> DataFrame:
    """Cancel orders pending for more than `limit_days`. Returns all orders with a `changed` flag."""
    shop = Database(spark, source).open_target(target, [ORDERS])
    return maintenance.cancel_stale_orders(shop, run_date, limit_days)


def recompute_order_totals(
    spark: SparkSession, source: str, target: str | None = None, only: str | None = None
) -> DataFrame:
    """Recompute totals from order lines, for all orders or those matching the SQL filter `only`."""
    shop = Database(spark, source).open_target(target, ORDER_TABLES)
    orders = maintenance.recompute_totals(shop, F.expr(only) if only else None)
    return orders.select("order_id", "old_total", "total", "changed")


def remove_bad_order_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Remove invalid order lines and recompute the affected orders' totals in one commit."""
    shop = Database(spark, source).open_target(target, (*ORDER_TABLES, PRODUCTS))
    orders = maintenance.remove_bad_lines(shop)
    return orders.select(
        "order_id", "removed_lines", "kept_lines", "old_total", "total"
    )


def update_customer_addresses(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply each customer's latest address from the change feed and flag the changed rows."""
    source_db = Database(spark, source)
    shop = source_db.open_target(target, (CUSTOMERS, CUSTOMER_CHANGES))
    customers = maintenance.update_addresses(shop, source_db.read(CUSTOMER_CHANGES))
    RunLog(shop, "update_customer_addresses").record(
        {CUSTOMERS: customers.filter("changed")}
    )
    return customers


def purge_void_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete cancelled and zero-value orders with their lines, and return a summary per table."""
    shop = Database(spark, source).open_target(target, ORDER_TABLES)
    amount_exprs = {ORDERS: F.col("total"), ORDER_ITEMS: line_value()}
    before = {table: shop.read(table) for table in amount_exprs}
    maintenance.purge_void_orders(shop)
    return union_by_name(
        summarize_table_change(table.name, before[table], shop.read(table), amount)
        for table, amount in amount_exprs.items()
    ).select(
        "table_name",
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
        "rows_after",
        coalesce_zero("amount_after").alias("value_after"),
    )


def delete_customers_restricted(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    signed_up_before: date = date(REPORTING_YEAR - 1, 1, 1),
) -> DataFrame:
    """Delete old accounts with no orders, and report which deletes were blocked by orders."""
    shop = Database(spark, source).open_target(target, (CUSTOMERS, ORDERS))
    return maintenance.delete_customers(
        shop, F.col("signup_date") < date_literal(signed_up_before)
    )


def _if_inserted(name: str) -> Column:
    return F.when(F.col("outcome") == inserts.INSERTED, F.col(name)).alias(name)
