"""Shared order filters and measures that keep metric definitions consistent across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.model.shop import CANCELLED, CLOSED_STATUSES, DELIVERED, PENDING

# Orders can arrive late, so sort by date and use the ID only as a tiebreaker.
ORDER_SORT_KEYS = ("order_date", "order_id")


def is_delivered() -> Column:
    return F.col("status") == DELIVERED


def is_cancelled() -> Column:
    return F.col("status") == CANCELLED


def is_pending() -> Column:
    return F.col("status") == PENDING


def is_open() -> Column:
    """Match orders that are neither delivered nor cancelled, including unrecognised statuses."""
    return ~F.col("status").isin(*CLOSED_STATUSES)


def sum_billed_if(condition: Column) -> Column:
    """Sum the billed totals of orders matching `condition`, returning 0 if none match."""
    return coalesce_zero(money_sum(F.when(condition, F.col("total"))))


def confirmed_revenue() -> Column:
    return sum_billed_if(is_delivered()).alias("confirmed_revenue")


def lost_revenue() -> Column:
    return sum_billed_if(is_cancelled()).alias("lost_revenue")


def pending_orders() -> Column:
    return F.count_if(is_pending()).alias("pending_orders")


def order_count() -> Column:
    return F.count("*").alias("order_count")
