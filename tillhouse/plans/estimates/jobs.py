"""Entry points for the estimation jobs. Each reads the shop database at `source`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import REPORTING_YEAR
from tillhouse.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.estimates import cancellation, forecast, sketches
from tillhouse.plans.views import Catalogue
from tillhouse.sources.database import Database

TEST_FROM = date(REPORTING_YEAR, 10, 1)


def approx_category_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct orders and customers per category and month, for frequent refreshes."""
    shop = Database(spark, source)
    return sketches.estimate_category_reach(
        *shop.read_each(ORDER_ITEMS, ORDERS), Catalogue.read(shop)
    )


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of each order and order item column, to help choose a table layout."""
    shop = Database(spark, source)
    tables = (ORDERS, ORDER_ITEMS)
    return union_by_name(
        sketches.estimate_column_cardinality(shop.read(table), table)
        for table in tables
    )


def approx_ticket_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly quantiles of delivered totals, which are more robust to outliers than a mean."""
    return sketches.estimate_ticket_quantiles(Database(spark, source).read(ORDERS))


def category_revenue_forecast(
    spark: SparkSession, source: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Fit each category's revenue trend for `year` and extrapolate it to the following January."""
    shop = Database(spark, source)
    items, orders = shop.read_each(ORDER_ITEMS, ORDERS)
    return forecast.fit_category_trends(items, orders, Catalogue.read(shop), year)


def cancellation_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train the cancellation model on closed orders, save it, and score every order."""
    shop = Database(spark, source)
    model_db = shop.open_target(target, (ORDERS, CUSTOMERS))
    features_df = cancellation.with_features(*shop.read_each(ORDERS, CUSTOMERS))
    cancellation.train(model_db, features_df, test_from)
    subset = cancellation.subset(test_from).alias("subset")
    return cancellation.score_orders(model_db, features_df).select(
        "order_id", subset, "risk"
    )


def expected_cancellation_losses(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Estimate losses on open orders using the model in `target`, training one if none exists."""
    shop = Database(spark, source)
    model_db = shop.open_target(target, (ORDERS, CUSTOMERS))
    features_df = cancellation.with_features(*shop.read_each(ORDERS, CUSTOMERS))
    if not model_db.exists(cancellation.MODEL):
        cancellation.train(model_db, features_df, test_from)
    return cancellation.estimate_losses(
        cancellation.score_orders(model_db, features_df)
    )
