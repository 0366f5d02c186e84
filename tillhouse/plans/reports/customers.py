"""Reports with one row per customer, or per group of customers.

Orders are aggregated before joining to customers to avoid skew: a walk-in account with a large share
of all orders contributes only one row to the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.dates import Period, month_label
from tillhouse.functions.measures import (
    ORDER_SORT_KEYS,
    sum_billed_if,
    confirmed_revenue,
    is_cancelled,
    is_delivered,
    is_open,
    order_count,
)
from tillhouse.functions.money import money_mean, money_sum, percent_of
from tillhouse.functions.published import CUSTOMER_TIER
from tillhouse.operators.joins import find_unreferenced_parents
from tillhouse.operators.picking import first_per_key, latest_per_key
from tillhouse.plans.views import customer_names


def marketing_list(
    customers: DataFrame, states: Sequence[str], signup_period: Period, main_domain: str
) -> DataFrame:
    """Return customers in `states` who signed up during `signup_period`, classified by email domain."""
    email = F.col("email")
    email_kind = first_matching_label(
        {"missing": email.isNull(), "main_provider": email.endswith(f"@{main_domain}")},
        otherwise="other",
    )
    is_eligible = F.col("state_code").isin(*states) & signup_period.contains(
        "signup_date"
    )
    return customers.filter(is_eligible).withColumn("email_kind", email_kind)


def filter_by_email_pattern(
    customers: DataFrame, pattern: str, ignore_case: bool = False
) -> DataFrame:
    """Return customers whose email matches a SQL LIKE pattern (`%` and `_` wildcards)."""
    like = F.ilike if ignore_case else F.like
    matching_customers = customers.filter(like("email", F.lit(pattern)))
    return matching_customers.select("customer_id", "customer_name", "email")


def find_customers_without_email(customers: DataFrame) -> DataFrame:
    """Return customers whose email is null. Empty strings are not treated as missing."""
    return customers.filter(F.col("email").isNull()).drop("email")


def find_customers_without_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers with no orders of any status, including cancelled."""
    return find_unreferenced_parents(customers, orders, "customer_id").select(
        "customer_id", "customer_name", "city", "signup_date"
    )


def assign_tiers(kpis: DataFrame) -> DataFrame:
    """Assign each customer in `views.customer_kpis` a tier based on order count."""
    customer_tier = CUSTOMER_TIER.publish(kpis.sparkSession)
    return kpis.select(
        "customer_id",
        "customer_name",
        "order_count",
        F.col("total_revenue").alias("total_spend"),
        customer_tier(F.col("order_count")).alias("tier"),
    )


def state_revenue(kpis: DataFrame) -> DataFrame:
    """Aggregate `views.customer_kpis` by state code, without normalising the codes."""
    return kpis.groupBy("state_code").agg(
        F.count("*").alias("customer_count"),
        money_sum("confirmed_revenue").alias("confirmed_revenue"),
    )


def find_high_spend_customers(
    orders: DataFrame, customers: DataFrame, threshold: Decimal
) -> DataFrame:
    """Return order metrics for customers whose spend on delivered orders exceeds `threshold`."""
    high_spenders = _aggregate_delivered_orders(orders).filter(
        F.col("total_spend") > F.lit(threshold)
    )
    return _join_customer_names(high_spenders.drop("billed_orders"), customers)


def find_customers_above_mean_ticket(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return customers whose mean delivered order value exceeds the mean of all delivered orders."""
    delivered_orders = orders.filter(is_delivered())
    overall_spend = delivered_orders.agg(money_sum("total")).scalar()
    overall_billed_count = delivered_orders.agg(F.count("total")).scalar()
    # Cross-multiply instead of dividing so rounding cannot affect the comparison of close means.
    is_above_mean = F.col("total_spend") * overall_billed_count > overall_spend * F.col(
        "billed_orders"
    )
    above_mean_df = _aggregate_delivered_orders(orders).filter(is_above_mean)
    return _join_customer_names(
        above_mean_df.select("customer_id", "order_count", "mean_ticket"), customers
    )


def revenue_at_risk(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Split each customer's non-cancelled revenue into confirmed (delivered) and at risk (open)."""
    customer_revenue = (
        orders.filter(~is_cancelled())
        .groupBy("customer_id")
        .agg(confirmed_revenue(), sum_billed_if(is_open()).alias("at_risk_revenue"))
    )
    total_revenue = F.col("confirmed_revenue") + F.col("at_risk_revenue")
    confirmed_pct = percent_of("confirmed_revenue", total_revenue)
    return _join_customer_names(customer_revenue, customers).withColumn(
        "confirmed_pct", confirmed_pct
    )


def get_latest_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's most recent order, regardless of status."""
    return _join_customer_names(
        latest_per_key(orders.drop("status"), "customer_id", ORDER_SORT_KEYS), customers
    )


def get_first_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's first non-cancelled order."""
    non_cancelled_orders = orders.filter(~is_cancelled()).drop("status")
    return _join_customer_names(
        first_per_key(non_cancelled_orders, "customer_id", ORDER_SORT_KEYS), customers
    )


def cohorts(orders: DataFrame) -> DataFrame:
    """Compute active customers and revenue by cohort (first order month) and activity month."""
    monthly_activity = (
        orders.filter(~is_cancelled())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("activity_month"))
        .agg(money_sum("total").alias("revenue"))
    )
    # With one row per customer and month, window partitions are small and no distinct count is needed.
    cohort_month = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return (
        monthly_activity.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "activity_month")
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumns(
            {name: month_label(name) for name in ("cohort_month", "activity_month")}
        )
    )


def _aggregate_delivered_orders(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(is_delivered())
        .groupBy("customer_id")
        .agg(
            order_count(),
            F.count("total").alias("billed_orders"),
            money_sum("total").alias("total_spend"),
            money_mean("total").alias("mean_ticket"),
            F.max("total").alias("largest_order"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def _join_customer_names(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer name after the id. The inner join drops rows with no matching customer."""
    return customer_names(customers).join(df, "customer_id")
