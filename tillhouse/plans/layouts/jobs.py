"""Entry points that write a table from `source` in a given layout and then query the copy.

The copy is written to the database at `target`, or to a new scratch location if none is given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import CALENDAR_PERIOD, FIRST_QUARTER
from tillhouse.functions.dates import Period
from tillhouse.functions.money import money_sum
from tillhouse.model.shop import DELIVERED, ORDERS
from tillhouse.model.table import Table
from tillhouse.model.warehouse import FACT_SALES, FACT_SALES_WITH_ITEM_ID
from tillhouse.plans.layouts import orders
from tillhouse.sources.database import Database


def layout_clustered(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    order_id: int | None = None,
) -> DataFrame:
    """Write orders sorted by id, then read all of them, or only `order_id` from its row group."""
    target_db = _materialize_layout(spark, source, target, orders.ORDERS_BY_ID)
    return (
        target_db.read(orders.ORDERS_BY_ID)
        if order_id is None
        else orders.find_order(target_db, order_id)
    )


def layout_by_date(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: Period = FIRST_QUARTER,
) -> DataFrame:
    """Write orders partitioned by month, then read `period` using partition pruning."""
    target_db = _materialize_layout(spark, source, target, orders.ORDERS_BY_DATE)
    return orders.find_orders_by_period(target_db, period).drop("customer_id")


def layout_status_date(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    status: str = DELIVERED,
    since: date = CALENDAR_PERIOD.start,
) -> DataFrame:
    """Write orders partitioned by status and sorted by date, then filter by `status` and `since`."""
    target_db = _materialize_layout(spark, source, target, orders.ORDERS_BY_STATUS)
    return orders.find_orders_by_status(target_db, status, since).select(
        "order_id", "order_date", "total"
    )


def layout_covering_customer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    customer_id: int | None = None,
    buckets: int = orders.CUSTOMER_BUCKETS,
) -> DataFrame:
    """Write orders bucketed by customer, then query one customer (default: the one with most orders)."""
    layout = orders.build_customer_layout(buckets)
    target_db = _materialize_layout(spark, source, target, layout)
    if customer_id is None:
        customer_id = orders.find_customer_with_most_orders(target_db.read(layout))
    return orders.find_orders_by_customer(target_db, customer_id, buckets).select(
        "order_id", "customer_id", "order_date", "total", "status"
    )


def layout_fact_by_month(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compact the fact table into evenly sized monthly files and return monthly counts and amounts."""
    warehouse = Database(spark, source).open_target(target, [FACT_SALES])
    warehouse.compact(FACT_SALES_WITH_ITEM_ID)
    partitioning = FACT_SALES.partitioning
    return (
        warehouse.read(FACT_SALES)
        .groupBy(partitioning.value.alias(partitioning.name))
        .agg(F.count("*").alias("facts"), money_sum("amount").alias("amount"))
    )


def _materialize_layout(
    spark: SparkSession, source: str, target: str | None, layout: Table
) -> Database:
    shop = Database(spark, source)
    target_db = shop.open_target(target, [ORDERS])
    target_db.replace(layout, layout.clustered(shop.read(ORDERS)))
    return target_db
