"""Reports on the warehouse star schema.

Facts join to the dimension versions they were loaded against, even if those versions are no
longer current. Where possible, facts are pre-aggregated by join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period
from tillhouse.functions.measures import is_delivered
from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.model.shop import ADDRESS
from tillhouse.model.warehouse import CUSTOMER_DIMENSION, FACT_SALES
from tillhouse.operators.history import join_version_as_of
from tillhouse.plans.warehouse.calendar import with_calendar
from tillhouse.sources.database import Snapshot


def read_facts(warehouse: Snapshot, period: Period | None) -> DataFrame:
    """Read facts in `period`, pruning other months' partitions, or all facts if it is None."""
    if period is None:
        return warehouse.read(FACT_SALES)
    return warehouse.read_between(FACT_SALES, *period.end_keys)


def category_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue, units and line count per category name."""
    version_totals = facts.groupBy("product_key").agg(
        money_sum("amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count("*").alias("line_count"),
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("revenue", "units", "line_count"))
    return (
        version_totals.join(products, "product_key")
        .groupBy("category_name")
        .agg(*agg_exprs)
    )


def reconcile_revenue(
    shop_revenue: DataFrame, warehouse_revenue: DataFrame
) -> DataFrame:
    """Compare shop and warehouse `revenue` by `category_name`. Null names form their own group."""

    def select_revenue_as(report: DataFrame, alias: str) -> DataFrame:
        return report.select("category_name", F.col("revenue").alias(alias))

    combined = select_revenue_as(shop_revenue, "shop_revenue").unionByName(
        select_revenue_as(warehouse_revenue, "warehouse_revenue"),
        allowMissingColumns=True,
    )
    shop_total = money_sum("shop_revenue")
    warehouse_total = money_sum("warehouse_revenue")
    return combined.groupBy("category_name").agg(
        shop_total.alias("shop_revenue"),
        warehouse_total.alias("warehouse_revenue"),
        (coalesce_zero(shop_total) - coalesce_zero(warehouse_total)).alias(
            "difference"
        ),
        shop_total.eqNullSafe(warehouse_total).alias("agrees"),
    )


def sales_history(
    facts: DataFrame, customers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return sales on dates in `calendar`, with customer attributes as of load time."""
    # The calendar is safe to broadcast: it has one row per day regardless of sales volume.
    return (
        facts.join(F.broadcast(calendar), "date_key")
        .join(customers, "customer_key")
        .select(
            "sale_key",
            "order_id",
            "customer_id",
            "customer_name",
            "city",
            "valid_from",
            F.col("calendar_date").alias("sale_date"),
            "amount",
        )
    )


def weekday_revenue(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return revenue and units by year, quarter and day of week."""
    daily_totals = facts.groupBy("date_key").agg(
        money_sum("amount").alias("revenue"), F.sum("quantity").alias("units")
    )
    return (
        with_calendar(daily_totals, calendar)
        .groupBy("year_no", "quarter_no", "weekday_name")
        .agg(money_sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    )


def top_category_by_state(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each state's highest-revenue category, including ties."""
    revenue = (
        facts.filter(F.col("amount").isNotNull())
        .join(customers.select("customer_key", "state_code"), "customer_key")
        .join(products.select("product_key", "category_name"), "product_key")
        .groupBy("state_code", "category_name")
        .agg(money_sum("amount").alias("revenue"))
    )
    # Window partitions are small: after aggregation, each state has one row per category.
    rank = F.rank().over(
        Window.partitionBy("state_code").orderBy(F.col("revenue").desc())
    )
    return revenue.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")


def city_at_purchase(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join delivered shop orders to the customer version valid as of the order date."""
    delivered_orders = orders.filter(is_delivered()).drop("status")
    return join_version_as_of(
        delivered_orders, "order_date", customers, CUSTOMER_DIMENSION, ADDRESS
    )
