"""Materialised aggregate table for the revenue dashboard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.labels import translate
from tillhouse.functions.measures import order_count
from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.model.table import BIGINT, INT, MONEY_SUM, TEXT, Field, Table

CUBE_DIMENSIONS = ("activity_month", "state_code", "revenue_class")

# `subtotal_level` is the grouping ID: a bitmask (4, 2, 1) of the row's rolled-up dimensions, which are null.
DASHBOARD = Table(
    "revenue_dashboard",
    (
        Field("subtotal_level", INT, required=True),
        *(Field(dimension, TEXT) for dimension in CUBE_DIMENSIONS),
        Field("order_count", BIGINT, required=True),
        Field("customer_count", BIGINT, required=True),
        Field("revenue", MONEY_SUM, required=True),
    ),
)


def compute_subtotals(
    orders: DataFrame,
    customers: DataFrame,
    class_by_status: Mapping[str, str],
    default_class: str,
) -> DataFrame:
    """Compute order count, exact customer count and revenue for every subset of `CUBE_DIMENSIONS`.

    Orders are pre-aggregated by customer, month and revenue class. This limits join skew from
    high-volume customers and reduces the rows that the cube expands into eight grouping sets.
    """
    customer_totals = orders.groupBy(
        "customer_id",
        month_label("order_date").alias("activity_month"),
        translate("status", class_by_status, default_class).alias("revenue_class"),
    ).agg(order_count(), money_sum("total").alias("revenue"))
    return (
        customer_totals.join(
            customers.select("customer_id", "state_code"), "customer_id", "left"
        )
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().alias("subtotal_level"),
            F.sum("order_count").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            coalesce_zero(money_sum("revenue")).alias("revenue"),
        )
    )
