"""Approximate distinct counts and quantiles, using fixed-size sketches that merge map-side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.measures import is_cancelled, is_delivered, order_count
from tillhouse.model.table import Field, Table
from tillhouse.plans.quality.profiles import completeness_metrics, profile_columns
from tillhouse.plans.views import Catalogue

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%, and exact counts for small sets.
REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct(column: str) -> Column:
    """Return an aggregate that estimates the distinct non-null count for a column of any type."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, REGISTER_BITS))


def estimate_category_reach(
    items: DataFrame, orders: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Count non-cancelled lines and estimate distinct orders and customers per category and month."""
    non_cancelled_orders = orders.filter(~is_cancelled()).withColumn(
        "activity_month", _order_month()
    )
    return (
        catalogue.describe(items.join(non_cancelled_orders, "order_id"))
        .groupBy("category_id", "activity_month")
        .agg(
            F.count("*").alias("line_count"),
            approx_distinct("order_id").alias("approx_orders"),
            approx_distinct("customer_id").alias("approx_customers"),
        )
        .withColumn("activity_month", month_label("activity_month"))
    )


def estimate_column_cardinality(df: DataFrame, table: Table) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""

    def build_metrics(field: Field) -> dict[str, Column]:
        return {
            **completeness_metrics(field),
            "approx_distinct": approx_distinct(field.name),
        }

    return profile_columns(df, table, build_metrics)


def estimate_ticket_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of delivered order totals, without interpolating between values."""
    quantiles = F.percentile_approx(
        "total", list(TICKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(TICKET_QUANTILES)
    )
    return (
        orders.filter(is_delivered() & F.col("total").isNotNull())
        .groupBy(_order_month().alias("activity_month"))
        .agg(order_count(), *quantile_columns)
        .withColumn("activity_month", month_label("activity_month"))
    )


def _order_month() -> Column:
    return F.trunc("order_date", "month")
