"""Extract shop data into staging so downstream steps do not read the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period, timestamp_literal
from tillhouse.functions.measures import is_delivered
from tillhouse.functions.money import line_value
from tillhouse.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillhouse.model.warehouse import STG_ORDERS, STG_SALES
from tillhouse.operators.joins import shuffled
from tillhouse.plans.views import Catalogue, customer_orders
from tillhouse.sources.database import Database, Snapshot, Transaction
from tillhouse.sources.sizing import create_small_task_session


def get_delivered_lines(shop: Snapshot) -> DataFrame:
    """Return delivered order lines inner joined to their customer, product and category.

    `list_price` is the current product price, while `amount` uses the price at the time of sale.
    """
    items, orders, customers = shop.read_each(ORDER_ITEMS, ORDERS, CUSTOMERS)
    catalogue = Catalogue.read(shop)
    delivered_orders = customer_orders(
        orders.filter(is_delivered()), shuffled(customers)
    )
    return (
        Catalogue(shuffled(catalogue.products), catalogue.categories)
        .describe(items)
        .join(shuffled(delivered_orders), "order_id")
        .withColumnRenamed("price", "list_price")
        .withColumn("amount", line_value())
    )


def stage_sales(shop: Snapshot, warehouse: Database | Transaction) -> DataFrame:
    """Overwrite the sales staging table with all delivered lines and return the stored rows."""
    lines = get_delivered_lines(shop.in_session(create_small_task_session(shop.spark)))
    return warehouse.replace(
        STG_SALES, lines.withColumn("loaded_at", timestamp_literal())
    )


def stage_orders(
    shop: Snapshot,
    warehouse: Database,
    period: Period | None = None,
    backfill: bool = False,
) -> DataFrame:
    """Append and return the orders that are not yet staged, optionally limited to `period`.

    Late-arriving orders are picked up by reloading their order date.
    """
    orders, customers = shop.read_each(ORDERS, CUSTOMERS)
    with warehouse.begin() as txn:
        txn.create(STG_ORDERS)
        period_orders = (
            orders.filter(period.contains("order_date")) if period else orders
        )
        new_orders = period_orders.join(
            shuffled(txn.read(STG_ORDERS)), "order_id", "left_anti"
        )
        staging_rows = customer_orders(new_orders, shuffled(customers)).withColumns(
            {"backfilled": F.lit(backfill), "loaded_at": timestamp_literal()}
        )
        return txn.append(STG_ORDERS, staging_rows)
