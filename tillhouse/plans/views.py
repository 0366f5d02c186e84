"""Joins and aggregations shared across jobs, and their registration as SQL views and functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import confirmed_revenue, lost_revenue, order_count
from tillhouse.functions.money import (
    line_value,
    money_mean,
    money_sum,
    coalesce_zero,
    percent_of,
)
from tillhouse.functions.published import BUSINESS_RULES, SqlFunction
from tillhouse.model.feeds import CHANGE_ORDER
from tillhouse.model.shop import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.model.table import BIGINT, DATE, MONEY_SUM, TEXT, Field, Table
from tillhouse.operators.joins import lookup
from tillhouse.operators.picking import latest_per_key
from tillhouse.sources.database import Snapshot

CUSTOMER_ORDERS_VIEW = "customer_orders"
CUSTOMER_KPIS_VIEW = "customer_kpis"
ITEM_DETAILS_VIEW = "item_details"
DESCRIBED_LINES_VIEW = "described_lines"
LINE_SHARES_VIEW = "line_shares"

LINE_DETAIL_COLUMNS = (
    "item_id, product_name, category_name, quantity, unit_price, subtotal"
)
ORDER_LINES = SqlFunction(
    "order_lines",
    "wanted_order_id BIGINT",
    "TABLE",
    f"SELECT {LINE_DETAIL_COLUMNS} FROM {DESCRIBED_LINES_VIEW} WHERE order_id = wanted_order_id",
)
ORDER_DETAILS = SqlFunction(
    "order_details",
    "wanted_order_id BIGINT",
    "TABLE",
    f"SELECT {LINE_DETAIL_COLUMNS}, share_pct FROM {LINE_SHARES_VIEW} WHERE order_id = wanted_order_id",
)

CUSTOMER_SUMMARY = Table(
    "customer_summary",
    (
        Field("customer_id", BIGINT, required=True),
        Field("customer_name", TEXT, required=True),
        Field("city", TEXT),
        Field("order_count", BIGINT, required=True),
        Field("confirmed_revenue", MONEY_SUM, required=True),
        Field("lost_revenue", MONEY_SUM, required=True),
        Field("last_order_date", DATE),
    ),
    key="customer_id",
)


@dataclass(frozen=True)
class Catalogue:
    """Product and category lookup tables."""

    products: DataFrame
    categories: DataFrame

    @classmethod
    def read(cls, shop: Snapshot) -> Catalogue:
        return cls(shop.read(PRODUCTS), shop.read_for_lookup(CATEGORIES))

    def describe(self, df: DataFrame) -> DataFrame:
        """Enrich `df` with product and category columns, dropping unmatched rows.

        The tables are joined in turn because Spark knows the size of each, but not of their join.
        """
        return lookup(
            df.join(self.products, "product_id"), self.categories, "category_id"
        )


def customer_names(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_name")


def customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders to customers to add the customer's current name and address."""
    return orders.join(customers, "customer_id").select(
        "order_id",
        "customer_id",
        "customer_name",
        "city",
        "state_code",
        "order_date",
        "status",
        "total",
    )


def customer_kpis(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute KPIs for every customer. `total_revenue` and `mean_ticket` include cancelled orders."""
    kpis = orders.groupBy("customer_id").agg(
        order_count(),
        money_sum("total").alias("total_revenue"),
        money_mean("total").alias("mean_ticket"),
        confirmed_revenue(),
        lost_revenue(),
        F.max("order_date").alias("last_order_date"),
    )
    return (
        customers.select("customer_id", "customer_name", "city", "state_code")
        .join(kpis, "customer_id", "left")
        .withColumns(
            {
                "order_count": F.coalesce("order_count", F.lit(0)),
                "confirmed_revenue": coalesce_zero("confirmed_revenue"),
                "lost_revenue": coalesce_zero("lost_revenue"),
            }
        )
    )


def item_details(
    items: DataFrame, orders: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Inner join order lines to their order, product and category, and add the subtotal."""
    return catalogue.describe(items.join(orders, "order_id")).select(
        "item_id",
        "order_id",
        "order_date",
        "status",
        "product_id",
        "product_name",
        "category_name",
        "quantity",
        "unit_price",
        line_value().alias("subtotal"),
    )


def line_totals(items: DataFrame) -> DataFrame:
    """Aggregate order lines into total `units` and `line_value` per order."""
    return items.groupBy("order_id").agg(
        F.sum("quantity").alias("units"), money_sum(line_value()).alias("line_value")
    )


def line_shares(lines: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    """Compute each enriched line's percentage of its order total, given in `line_value`."""
    return lines.select(
        *order_columns,
        "item_id",
        "product_name",
        "category_name",
        "quantity",
        "unit_price",
        line_value().alias("subtotal"),
        percent_of(line_value(), "line_value").alias("share_pct"),
    )


def get_latest_changes(feed: DataFrame, key: str) -> DataFrame:
    """Return the latest change feed record for each `key`. Records with a null key are dropped."""
    return latest_per_key(feed.filter(F.col(key).isNotNull()), key, CHANGE_ORDER)


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view (not materialized) and read it back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_order_lines(items: DataFrame, catalogue: Catalogue) -> None:
    """Register a table function for use as `FROM order_lines(42)` or in a `LATERAL` join to orders."""
    lines = catalogue.describe(items).withColumn("subtotal", line_value())
    publish_view(DESCRIBED_LINES_VIEW, lines)
    ORDER_LINES.publish(items.sparkSession)


def publish_order_details(items: DataFrame, catalogue: Catalogue) -> None:
    """Register `order_details`: `order_lines` plus each line's share, which costs a second pass."""
    lines = catalogue.describe(items)
    with_totals = lookup(lines, line_totals(lines), "order_id", nulls_match=False)
    publish_view(LINE_SHARES_VIEW, line_shares(with_totals, ["order_id"]))
    ORDER_DETAILS.publish(items.sparkSession)


def publish_all(shop: Snapshot) -> None:
    """Register every shared view and business rule in the Spark session."""
    items, orders, customers = shop.read_each(ORDER_ITEMS, ORDERS, CUSTOMERS)
    catalogue = Catalogue.read(shop)
    publish_view(CUSTOMER_ORDERS_VIEW, customer_orders(orders, customers))
    publish_view(CUSTOMER_KPIS_VIEW, customer_kpis(orders, customers))
    publish_view(ITEM_DETAILS_VIEW, item_details(items, orders, catalogue))
    publish_order_lines(items, catalogue)
    publish_order_details(items, catalogue)
    for rule in BUSINESS_RULES:
        rule.publish(shop.spark)
