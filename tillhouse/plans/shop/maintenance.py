"""Idempotent updates and deletes on the shop tables, each applied in a single commit."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.dates import date_literal, timestamp_literal
from tillhouse.functions.measures import is_cancelled, is_pending
from tillhouse.functions.money import as_money, line_value, money_sum, overflows_money
from tillhouse.model.shop import (
    ADDRESS,
    CANCELLED,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from tillhouse.model.table import (
    BIGINT,
    BOOLEAN,
    INT,
    MONEY,
    MONEY_SUM,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
)
from tillhouse.operators.changes import (
    CHANGED,
    apply_deletions,
    delete_where,
    check_delete_restrictions,
    update_from,
    update_where,
)
from tillhouse.operators.joins import flag_matches, union_by_name
from tillhouse.plans.views import get_latest_changes, line_totals
from tillhouse.sources.database import Database, Transaction
from tillhouse.sources.scratch import pin

log = logging.getLogger(__name__)

CANCELLATION_RUNS = Table(
    "cancellation_runs",
    (
        Field("cancelled_orders", BIGINT, required=True),
        Field("limit_days", INT, required=True),
        Field("ran_at", TIMESTAMP, required=True),
    ),
)

# Orders whose line sum overflowed the `total` column in the latest recomputation.
OVERSIZED_ORDERS = Table(
    "oversized_orders",
    (ORDERS.field("order_id"), ORDERS.field("total"), Field("line_value", MONEY_SUM)),
    key="order_id",
)
RECOMPUTATION_AUDIT_FIELDS = (
    Field("old_total", MONEY),
    Field("line_value", MONEY_SUM),
    Field("oversized", BOOLEAN),
    CHANGED,
)
REMOVED_ITEMS = ORDER_ITEMS.extended(Field("reason", TEXT), name="removed_order_items")


def cancel_stale_orders(shop: Database, run_date: date, limit_days: int) -> DataFrame:
    """Cancel orders pending for more than `limit_days`, and log the run. Returns all orders."""
    is_stale = is_pending() & (
        F.datediff(date_literal(run_date), "order_date") > limit_days
    )
    with shop.begin() as txn:
        updated = update_where(txn.read(ORDERS), is_stale, {"status": F.lit(CANCELLED)})
        orders = txn.replace(ORDERS.extended(CHANGED), updated)
        run_summary = orders.agg(
            F.count_if("changed").alias("cancelled_orders"),
            F.lit(limit_days).alias("limit_days"),
            timestamp_literal().alias("ran_at"),
        )
        summary_row = txn.append(CANCELLATION_RUNS, run_summary).first()
    log.info("cancelled %d orders pending for over %d days at %s", *summary_row)
    return orders


def recompute_totals(shop: Database, condition: Column | None = None) -> DataFrame:
    """Set each total to the sum of its lines (null if none). Returns all orders, with `old_total`.

    `condition` limits the update to matching orders. An order whose sum overflows keeps its total
    and is recorded in `oversized_orders`.
    """
    with shop.begin() as txn:
        orders, items = txn.read_each(ORDERS, ORDER_ITEMS)
        if condition is not None:
            items = items.join(orders.filter(condition), "order_id", "left_semi")
        with_line_totals = orders.join(line_totals(items), "order_id", "left")
        return _store_totals(
            txn, with_line_totals, F.lit(True) if condition is None else condition
        )


def remove_bad_lines(shop: Database) -> DataFrame:
    """Move invalid lines to `removed_order_items` and recompute totals for affected orders only.

    Returns all orders, with `old_total` and the `removed_lines` and `kept_lines` counts.
    """
    reason = first_matching_label(
        {
            "bad_quantity": F.col("quantity") <= 0,
            "unknown_product": ~F.col("has_product"),
            "overflow": overflows_money(line_value()),
        }
    )
    is_invalid = F.col("reason").isNotNull()
    count_columns = ("removed_lines", "kept_lines")
    with shop.begin() as txn:
        orders, items, products = txn.read_each(ORDERS, ORDER_ITEMS, PRODUCTS)
        flagged_items = flag_matches(items, products, "product_id", "has_product")
        previously_removed = (
            txn.read(REMOVED_ITEMS) if txn.exists(REMOVED_ITEMS) else None
        )
        txn.split(
            flagged_items.withColumn("reason", reason),
            is_invalid,
            ORDER_ITEMS,
            REMOVED_ITEMS,
        )
        order_stats = (
            union_by_name(txn.read_each(ORDER_ITEMS, REMOVED_ITEMS))
            .groupBy("order_id")
            .agg(
                F.count_if(is_invalid).alias("removed_lines"),
                F.count_if(~is_invalid).alias("kept_lines"),
                money_sum(F.when(~is_invalid, line_value())).alias("line_value"),
            )
        )
        if previously_removed is not None:
            txn.append(REMOVED_ITEMS, previously_removed)
        with_line_totals = orders.join(order_stats, "order_id", "left").fillna(
            0, count_columns
        )
        count_fields = (Field(name, BIGINT) for name in count_columns)
        return _store_totals(
            txn, with_line_totals, F.col("removed_lines") > 0, *count_fields
        )


def update_addresses(shop: Database, feed: DataFrame) -> DataFrame:
    """Update each customer's city and state from their latest change. Returns all customers."""
    latest_changes = get_latest_changes(feed, "customer_id")
    updated = update_from(shop.read(CUSTOMERS), latest_changes, "customer_id", ADDRESS)
    return shop.replace(CUSTOMERS.extended(CHANGED), updated)


def purge_void_orders(shop: Database) -> None:
    """Delete cancelled and zero-total orders, removing their lines first."""
    is_void = is_cancelled() | (F.col("total") == 0)
    with shop.begin() as txn:
        orders, items = txn.read_each(ORDERS, ORDER_ITEMS)
        txn.replace(
            ORDER_ITEMS, items.join(orders.filter(is_void), "order_id", "left_anti")
        )
        txn.replace(ORDERS, delete_where(orders, is_void))


def delete_customers(shop: Database, condition: Column) -> DataFrame:
    """Delete customers matching `condition`, except those with orders. Deletes do not cascade.

    Returns every matching customer with their `order_count` and `outcome`.
    """
    customers, orders = shop.read_each(CUSTOMERS, ORDERS)
    candidates = customers.filter(condition).select("customer_id", "customer_name")
    outcomes = pin(
        check_delete_restrictions(candidates, orders, "customer_id", "order_count")
    )
    shop.replace(CUSTOMERS, apply_deletions(customers, outcomes, "customer_id"))
    return outcomes


def _store_totals(
    txn: Transaction,
    with_line_totals: DataFrame,
    condition: Column,
    *extra_fields: Field,
) -> DataFrame:
    """Overwrite orders, setting `total` to `line_value` where `condition` holds, unless it overflows."""
    is_oversized = condition & overflows_money("line_value")
    updated = update_where(
        with_line_totals.withColumns(
            {"old_total": F.col("total"), "oversized": is_oversized}
        ),
        condition & ~F.col("oversized"),
        {"total": as_money("line_value")},
    )
    orders = txn.replace(
        ORDERS.extended(*RECOMPUTATION_AUDIT_FIELDS, *extra_fields), updated
    )
    txn.replace(OVERSIZED_ORDERS, orders.filter("oversized"))
    return orders
