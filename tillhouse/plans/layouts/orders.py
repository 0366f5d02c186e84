"""Four physical layouts of the orders table, and the lookup each is optimised for.

Lookups use partition pruning to skip directories, and Parquet min/max statistics on sorted columns
to skip row groups. Every sort key ends with the unique order id, which spreads a skewed date,
status or customer across many tasks and files.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period, date_literal
from tillhouse.model.shop import ORDERS, STATUSES
from tillhouse.model.table import BIGINT, DATE, INT, TEXT, Partitioning, Table
from tillhouse.sources.database import Snapshot

CUSTOMER_BUCKETS = 16


def _truncate_to_month(day: Column) -> Column:
    return F.trunc(day, "month")


def _status_group(status: Column) -> Column:
    """Map unknown statuses to "other" so dirty data cannot create excess or malformed partitions."""
    return F.when(status.isin(*STATUSES), status).otherwise("other")


ORDERS_BY_ID = replace(ORDERS, name="orders_by_id", sort_by=("order_id",))
ORDERS_BY_DATE = replace(
    ORDERS,
    name="orders_by_date",
    partitioning=Partitioning("order_month", DATE, "order_date", _truncate_to_month),
    sort_by=("order_date", "order_id"),
)
ORDERS_BY_STATUS = replace(
    ORDERS,
    name="orders_by_status",
    partitioning=Partitioning("status_group", TEXT, "status", _status_group),
    sort_by=("order_date", "order_id"),
)


def build_customer_layout(buckets: int = CUSTOMER_BUCKETS) -> Table:
    """Define an orders table hash-bucketed by customer. The table name includes the bucket count, so
    a reader using a different count finds no table instead of reading the wrong bucket.
    """
    if buckets < 1:
        raise ValueError("the orders need at least one bucket")

    def hash_to_bucket(customer_id: Column) -> Column:
        return F.pmod(F.xxhash64(customer_id.cast(BIGINT)), F.lit(buckets)).cast(INT)

    return replace(
        ORDERS,
        name=f"orders_by_customer_{buckets}",
        partitioning=Partitioning("bucket", INT, "customer_id", hash_to_bucket),
        sort_by=("customer_id", "order_id"),
    )


def find_order(database: Snapshot, order_id: int) -> DataFrame:
    """Look up an order in `ORDERS_BY_ID`, scanning only the row group whose range contains its id."""
    return database.read(ORDERS_BY_ID).filter(F.col("order_id") == order_id)


def find_orders_by_period(database: Snapshot, period: Period) -> DataFrame:
    """Read the orders in `period` from the matching month partitions of `ORDERS_BY_DATE`."""
    return database.read_between(ORDERS_BY_DATE, *period.ends)


def find_orders_by_status(database: Snapshot, status: str, since: date) -> DataFrame:
    """Read orders with `status` dated on or after `since` from one partition of `ORDERS_BY_STATUS`."""
    matching_orders = database.read_between(
        ORDERS_BY_STATUS, F.lit(status), F.lit(status)
    )
    return matching_orders.filter(F.col("order_date") >= date_literal(since))


def find_orders_by_customer(
    database: Snapshot, customer_id: int | None, buckets: int = CUSTOMER_BUCKETS
) -> DataFrame:
    """Read all of a customer's orders from one bucket of the `build_customer_layout` table."""
    return database.read_between(
        build_customer_layout(buckets), F.lit(customer_id), F.lit(customer_id)
    )


def find_customer_with_most_orders(orders: DataFrame) -> int | None:
    """Return the customer id with the most orders (lowest id on ties), or None if `orders` is empty."""
    top_customer = (
        orders.groupBy("customer_id")
        .count()
        .orderBy(F.desc("count"), "customer_id")
        .first()
    )
    return top_customer.customer_id if top_customer else None
