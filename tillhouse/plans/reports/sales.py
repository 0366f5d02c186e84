"""Sales reports by product and category.

Order lines are pre-aggregated by product before joining the catalogue, so best-selling products
do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period
from tillhouse.functions.measures import is_cancelled, is_delivered
from tillhouse.functions.money import line_value, money_sum
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_ranks
from tillhouse.plans.views import Catalogue
from tillhouse.sources.scratch import pin

PRODUCT_REVENUE_COLUMNS = (
    "product_id",
    "product_name",
    "category_id",
    "category_name",
    "revenue",
)


def filter_lines_by_orders(
    items: DataFrame, orders: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return the lines belonging to `orders`, optionally limited to orders in `period`."""
    if period:
        orders = orders.filter(period.contains("order_date"))
    return items.join(orders, "order_id", "left_semi")


def product_sales(items: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return `units` and `revenue` for each catalogue product in `items`."""
    product_totals = items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), money_sum(line_value()).alias("revenue")
    )
    return catalogue.describe(product_totals)


def category_revenue(
    items: DataFrame,
    orders: DataFrame,
    catalogue: Catalogue,
    period: Period | None = None,
) -> DataFrame:
    """Return delivered revenue per category at order-line prices, optionally within `period`."""
    return (
        product_sales(
            filter_lines_by_orders(items, orders.filter(is_delivered()), period),
            catalogue,
        )
        .groupBy("category_id", "category_name")
        .agg(money_sum("revenue").alias("revenue"))
    )


def category_summary(
    items: DataFrame, orders: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Return distinct order count, units, revenue and mean unit price per category for `orders`."""
    category_cols = ("category_id", "category_name")
    category_order_totals = (
        catalogue.describe(filter_lines_by_orders(items, orders))
        .groupBy(*category_cols, "order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            money_sum(line_value()).alias("revenue"),
            money_sum("unit_price").alias("prices"),
        )
    )
    return category_order_totals.groupBy(*category_cols).agg(
        F.count("*").alias("order_count"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        (money_sum("prices").cast("double") / F.sum("lines")).alias("mean_unit_price"),
    )


def top_by_units(items: DataFrame, catalogue: Catalogue, top_n: int) -> DataFrame:
    """Return the `top_n` products by units, ordered by `place`. Ties go to the lower product ID."""
    output_cols = ("product_id", "product_name", "category_name", "units")
    top_products = (
        product_sales(items, catalogue)
        .orderBy(F.desc("units"), "product_id")
        .limit(top_n)
    )
    collected = top_products.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("units"), *output_cols))).alias(
            "top"
        )
    )
    return collected.select(F.posexplode("top").alias("index", "entry")).select(
        (F.col("index") + 1).alias("place"), *(f"entry.{name}" for name in output_cols)
    )


def top_by_revenue(
    items: DataFrame,
    orders: DataFrame,
    catalogue: Catalogue,
    period: Period,
    top_n: int = 1,
) -> DataFrame:
    """Return the `top_n` products by non-cancelled revenue in `period`.

    Ties go to the lower product ID.
    """
    return (
        product_sales(
            filter_lines_by_orders(items, orders.filter(~is_cancelled()), period),
            catalogue,
        )
        .select("product_id", "product_name", "revenue")
        .orderBy(F.col("revenue").desc(), "product_id")
        .limit(top_n)
    )


def rank_in_category(items: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Rank sold products by revenue within each category. Ties share a rank."""
    product_totals = pin(
        product_sales(items, catalogue).select(*PRODUCT_REVENUE_COLUMNS)
    )
    ranked = with_ranks(product_totals, "revenue", within=["category_id"])
    return ranked.select(*PRODUCT_REVENUE_COLUMNS, F.col("rank").alias("revenue_rank"))


def find_best_and_worst_sellers(items: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return sold products with the highest or lowest revenue per category, including ties."""
    product_totals = product_sales(items, catalogue)
    revenue_bounds = product_totals.groupBy("category_id").agg(
        F.max("revenue").alias("highest"), F.min("revenue").alias("lowest")
    )
    revenue = F.col("revenue")
    rank_label = F.when(revenue == F.col("highest"), "best").when(
        revenue == F.col("lowest"), "worst"
    )
    return (
        lookup(product_totals, revenue_bounds, "category_id")
        .select(*PRODUCT_REVENUE_COLUMNS, rank_label.alias("standing"))
        .filter(F.col("standing").isNotNull())
    )
