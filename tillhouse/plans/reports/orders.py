"""Reports at order or order-line grain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.dates import Period, date_literal
from tillhouse.functions.labels import logistics_priority, revenue_class, value_segment
from tillhouse.functions.measures import (
    ORDER_SORT_KEYS,
    is_cancelled,
    is_delivered,
    is_open,
)
from tillhouse.functions.money import line_value, money_sum
from tillhouse.functions.published import DISCOUNTED, TICKET_BAND
from tillhouse.model.table import MONEY
from tillhouse.operators.joins import expand, lookup, repeat_rows, union_by_name
from tillhouse.operators.ordering import (
    ntile_from_position,
    with_group_row_number,
    with_row_number,
)
from tillhouse.operators.outliers import flag_outliers, find_outliers_iteratively
from tillhouse.operators.picking import concat_texts_per_key
from tillhouse.plans.views import (
    Catalogue,
    customer_names,
    customer_orders,
    line_shares,
    line_totals,
)


def get_orders_in_period(
    orders: DataFrame, customers: DataFrame, period: Period
) -> DataFrame:
    """Return orders in `period` that have a matching customer, with the customer name."""
    return customer_orders(
        orders.filter(period.contains("order_date")), customers
    ).select("order_id", "customer_name", "order_date", "status", "total")


def get_lines_in_period(
    items: DataFrame, orders: DataFrame, customers: DataFrame, period: Period
) -> DataFrame:
    """Return `get_orders_in_period` rows with `line_count`, repeated once per order line."""
    line_counts = items.groupBy("order_id").agg(F.count("*").alias("line_count"))
    orders_with_counts = get_orders_in_period(orders, customers, period).join(
        line_counts, "order_id"
    )
    return repeat_rows(orders_with_counts, "order_id", times="line_count")


def find_follow_up_orders(
    orders: DataFrame, statuses: Sequence[str], threshold: Decimal, since: date
) -> DataFrame:
    """Return orders in `statuses` with a total above `threshold`, dated on or after `since`."""
    needs_follow_up = (
        F.col("status").isin(*statuses)
        & (F.col("total") > F.lit(threshold))
        & (F.col("order_date") >= date_literal(since))
    )
    return orders.filter(needs_follow_up).select(
        "order_id", "status", "total", "order_date"
    )


def compute_open_order_ages(orders: DataFrame, run_date: date) -> DataFrame:
    """Return open orders (neither delivered nor cancelled) with their age in days, oldest first."""
    age_days = F.datediff(date_literal(run_date), "order_date").alias("age_days")
    open_orders = orders.filter(is_open()).select(
        "order_id", "status", "order_date", "total", age_days
    )
    return open_orders.orderBy(F.col("age_days").desc(), "order_id")


def list_orders_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join customers to orders. Order columns are null for customers with no orders."""
    return expand(
        customer_names(customers),
        orders.select("customer_id", "order_id", "status", "total"),
        "customer_id",
    )


def build_order_ledger(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all orders with the customer name, which is null if no customer matches."""
    return customers.join(orders, "customer_id", "right").select(
        "order_id", "customer_id", "customer_name", "order_date", "status", "total"
    )


def assign_ticket_bands(orders: DataFrame, percent_off: int) -> DataFrame:
    """Return delivered orders with their ticket band and total discounted by `percent_off`."""
    ticket_band = TICKET_BAND.publish(orders.sparkSession)
    discounted = DISCOUNTED.publish(orders.sparkSession)
    total = F.col("total")
    return orders.filter(is_delivered()).select(
        "order_id",
        total,
        ticket_band(total).alias("ticket_band"),
        discounted(total, F.lit(percent_off)).alias(f"total_{percent_off}_off"),
    )


def build_priority_queue(
    orders: DataFrame,
    high_value_threshold: Decimal,
    priorities: Mapping[str, str],
    classes: Mapping[str, str],
) -> DataFrame:
    """Label all orders and number them by priority label, then by descending total."""
    labelled_orders = orders.select(
        "order_id",
        "status",
        "total",
        logistics_priority("status", priorities).alias("priority"),
        revenue_class("status", classes).alias("revenue_class"),
        value_segment("total", high_value_threshold).alias("value_segment"),
    )
    sort_keys = ["priority", F.col("total").desc_nulls_last(), "order_id"]
    return with_row_number(labelled_orders, sort_keys, "queue_no")


def number_orders_per_customer(
    orders: DataFrame, customers: DataFrame, num_stages: int
) -> DataFrame:
    """Number each customer's orders oldest-first and newest-first, and assign ntile stages."""
    numbered_orders = with_group_row_number(
        orders.drop("status"),
        ["customer_id"],
        ORDER_SORT_KEYS,
        groups=customer_names(customers),
    )
    order_no = F.col("position")
    group_size = F.col("group_rows")
    return numbered_orders.select(
        "order_id",
        "customer_id",
        "customer_name",
        "order_date",
        "total",
        order_no.alias("order_no"),
        (group_size - order_no + 1).alias("recency_no"),
        ntile_from_position(order_no, group_size, num_stages).alias("stage_no"),
    )


def with_line_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders that have lines, with their total units and line value."""
    return orders.select("order_id", "status").join(line_totals(items), "order_id")


def with_customer_totals(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each order's line totals with the customer's lifetime order count and spend."""
    order_totals = items.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("quantity").alias("units"),
        money_sum(line_value()).alias("line_value"),
    )
    lifetime_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("customer_orders"),
        money_sum("total").alias("customer_spend"),
    )
    customer_summary = customer_names(customers).join(lifetime_totals, "customer_id")
    order_summary = orders.select("order_id", "customer_id").join(
        order_totals, "order_id"
    )
    return lookup(order_summary, customer_summary, "customer_id").select(
        "order_id",
        *customer_summary.columns,
        "distinct_products",
        "units",
        "line_value",
    )


def expand_order_lines(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    catalogue: Catalogue,
    keep_empty: bool,
) -> DataFrame:
    """Expand orders to one row per line. With `keep_empty`, orders with no lines get one row."""
    lines = catalogue.describe(items)
    headers = customer_orders(orders, customers).select(
        "order_id", "customer_name", "order_date"
    )
    order_totals = headers.join(line_totals(lines), "order_id", "left")
    line_details = line_shares(lookup(lines, order_totals, "order_id"), headers.columns)
    empty_orders = order_totals.filter(F.col("line_value").isNull()).select(
        *headers.columns
    )
    return union_by_name([line_details, empty_orders]) if keep_empty else line_details


def concat_product_names(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Concatenate each order's product names into a comma-separated string, in line order."""
    lines = items.join(products, "product_id")
    names = concat_texts_per_key(
        lines, "order_id", "product_name", position="item_id", separator=", "
    )
    return names.join(orders.select("order_id"), "order_id").select(
        "order_id",
        F.col("text_count").alias("line_count"),
        F.col("product_name").alias("product_names"),
    )


def flag_order_outliers(
    orders: DataFrame, customers: DataFrame, num_stddevs: int
) -> DataFrame:
    """Flag outliers among repeat customers' non-cancelled orders, using each customer's mean."""
    non_cancelled_orders = orders.filter(~is_cancelled()).select(
        "order_id", "customer_id", "total"
    )
    flagged_orders = flag_outliers(
        non_cancelled_orders,
        "customer_id",
        "total",
        num_stddevs,
        customer_names(customers),
    )
    return flagged_orders.filter(F.col("group_rows") >= 2).select(
        "order_id",
        "customer_id",
        "customer_name",
        "total",
        F.col("group_mean").cast(MONEY).alias("customer_mean"),
        F.col("group_stddev").cast(DecimalType(12, 2)).alias("customer_stddev"),
        F.col("is_outlier").alias("suspicious"),
    )


def find_masked_outliers(
    orders: DataFrame, max_passes: int, num_stddevs: int
) -> DataFrame:
    """Iteratively find outliers among non-cancelled orders, with the pass that detected each."""
    billed_orders = orders.filter(~is_cancelled() & F.col("total").isNotNull())
    order_totals = billed_orders.select("order_id", "customer_id", "total")
    outliers = find_outliers_iteratively(
        order_totals, "customer_id", "total", max_passes, num_stddevs
    )
    return outliers.withColumnRenamed("pass_no", "round_no")
