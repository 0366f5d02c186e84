"""Catalogue reports on prices, stock and unsold products."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.labels import STOCK_LEVELS, Bands, availability
from tillhouse.functions.money import (
    line_value,
    money_mean,
    money_sum,
    rounded_quotient,
)
from tillhouse.functions.published import DISCOUNTED
from tillhouse.operators.joins import find_unreferenced_parents
from tillhouse.operators.ordering import with_ranks

PRICE_LIST_COLUMNS = ("product_id", "product_name", "price")


def stock_valuation(products: DataFrame, levels: Bands = STOCK_LEVELS) -> DataFrame:
    """Return each product's stock value at list price, stock level and availability."""
    return products.select(
        *PRICE_LIST_COLUMNS,
        "stock",
        line_value("stock", "price").alias("stock_value"),
        levels.label("stock").alias("stock_level"),
        availability("stock").alias("availability"),
    )


def find_low_stock_products(
    products: DataFrame, price_above: Decimal, stock_below: int
) -> DataFrame:
    """Return products priced above `price_above` with stock below `stock_below`."""
    needs_reorder = (F.col("price") > F.lit(price_above)) & (
        F.col("stock") < stock_below
    )
    return products.filter(needs_reorder).select(*PRICE_LIST_COLUMNS, "stock")


def summarize_products(products: DataFrame) -> DataFrame:
    """Return a single-row summary of product count, price statistics and stock totals."""
    return products.agg(
        F.count("*").alias("product_count"),
        F.min("price").alias("lowest_price"),
        money_mean("price").alias("mean_price"),
        F.max("price").alias("highest_price"),
        F.sum("stock").alias("units_in_stock"),
        money_sum(line_value("stock", "price")).alias("stock_value"),
    )


def assign_price_bands(products: DataFrame, bands: Bands) -> DataFrame:
    """Return each product's price band and its catalogue-wide rank and dense rank by price."""
    return with_ranks(products, "price").select(
        *PRICE_LIST_COLUMNS,
        bands.label("price").alias("price_band"),
        F.col("rank").alias("price_rank"),
        F.col("dense_rank").alias("dense_price_rank"),
    )


def shelf_labels(products: DataFrame, bands: Bands) -> DataFrame:
    """Return each product's price band and availability."""
    return products.select(
        *PRICE_LIST_COLUMNS,
        bands.label("price").alias("price_band"),
        availability("stock").alias("availability"),
    )


def find_products_above_mean_price(products: DataFrame) -> DataFrame:
    """Return products priced above the exact mean, with the difference rounded to cents."""
    price_count = products.agg(F.count("price")).scalar()
    price_sum = products.agg(money_sum("price")).scalar()
    scaled_diff = F.col("price") * price_count - price_sum
    above_mean = rounded_quotient(scaled_diff, price_count, 2).cast(DecimalType(12, 2))
    return products.filter(scaled_diff > 0).select(
        *PRICE_LIST_COLUMNS, above_mean.alias("above_mean")
    )


def discount_list(
    products: DataFrame, price_above: Decimal, percents: Sequence[int]
) -> DataFrame:
    """Return products priced above `price_above`, with one `price_N_off` column per percentage."""
    discounted = DISCOUNTED.publish(products.sparkSession)
    discount_cols = (
        discounted(F.col("price"), F.lit(pct)).alias(f"price_{pct}_off")
        for pct in percents
    )
    return products.filter(F.col("price") > F.lit(price_above)).select(
        *PRICE_LIST_COLUMNS, *discount_cols
    )


def find_unsold_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return products with no order lines. Lines of cancelled or missing orders count as sales."""
    return find_unreferenced_parents(products, items, "product_id").select(
        "product_id", "product_name"
    )
