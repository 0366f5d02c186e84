"""Reports on billed revenue over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.dates import Period
from tillhouse.functions.measures import (
    ORDER_SORT_KEYS,
    confirmed_revenue,
    is_delivered,
    lost_revenue,
    order_count,
    pending_orders,
)
from tillhouse.functions.money import to_cents, money_sum
from tillhouse.model.table import MONEY_SUM
from tillhouse.operators.ordering import with_running_values


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return delivered order count and revenue for each month with delivered orders."""
    delivered_orders = orders.filter(is_delivered())
    return delivered_orders.groupBy(*_year_month_columns()).agg(
        order_count(), money_sum("total").alias("revenue")
    )


def year_to_date(orders: DataFrame, year: int) -> DataFrame:
    """Return monthly delivered revenue for `year` with the year-to-date total."""
    monthly_totals = monthly_revenue(
        orders.filter(Period.year(year).contains("order_date"))
    )
    ytd_revenue = money_sum("revenue").over(
        Window.partitionBy("order_year").orderBy("order_month")
    )
    return monthly_totals.select(
        "order_month", "revenue", ytd_revenue.alias("cumulative_revenue")
    )


def status_pivot(orders: DataFrame) -> DataFrame:
    """Return delivered and pending order counts and confirmed and lost revenue per month."""
    return orders.groupBy(*_year_month_columns()).agg(
        F.count_if(is_delivered()).alias("delivered_orders"),
        confirmed_revenue(),
        lost_revenue(),
        pending_orders(),
    )


def running_revenue(orders: DataFrame, window_size: int) -> DataFrame:
    """Return delivered orders with cumulative revenue and a `window_size`-order moving average."""
    if window_size < 1:
        raise ValueError("a moving mean spans at least one order")

    def build_moving_average(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(1 - window_size, Window.currentRow)
        total_cents = F.sum(to_cents("total")).over(trailing_window)
        count = F.count("total").over(trailing_window)
        return {"moving_mean": F.try_divide(total_cents / 100, count)}

    return with_running_values(
        _delivered_totals(orders),
        ORDER_SORT_KEYS,
        sums={"cumulative_revenue": F.col("total").cast(MONEY_SUM)},
        nearby=build_moving_average,
        reach=window_size - 1,
    )


def value_changes(orders: DataFrame) -> DataFrame:
    """Return delivered orders with previous and next totals and the change from the previous."""

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_total": F.lag("total").over(window),
            "next_total": F.lead("total").over(window),
        }

    orders_with_lag_lead = with_running_values(
        _delivered_totals(orders), ORDER_SORT_KEYS, nearby=build_lag_lead_columns
    )
    change = (F.col("total") - F.col("previous_total")).cast(DecimalType(12, 2))
    return orders_with_lag_lead.withColumn("total_change", change)


def _year_month_columns() -> list[Column]:
    return [
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
    ]


def _delivered_totals(orders: DataFrame) -> DataFrame:
    return orders.filter(is_delivered()).select("order_id", "order_date", "total")
