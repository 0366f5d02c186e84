"""Report entry points. `source` is the directory of the database containing the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import (
    CALENDAR_PERIOD,
    FIRST_QUARTER,
    REPORTING_YEAR,
    RUN_DATE,
    SECOND_QUARTER,
)
from tillhouse.functions.dates import Period
from tillhouse.functions.labels import (
    FINE_PRICE_BANDS,
    HIGH_VALUE_THRESHOLD,
    IN_PROGRESS,
    LOGISTICS_PRIORITIES,
    PRICE_BANDS,
    REVENUE_CLASSES,
    STOCK_LEVELS,
    Bands,
)
from tillhouse.functions.measures import is_cancelled, is_delivered
from tillhouse.model.shop import (
    APPROVED,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PENDING,
    PRODUCTS,
)
from tillhouse.model.table import Table
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT
from tillhouse.plans import views
from tillhouse.plans.reports import (
    customers,
    dashboard,
    orders,
    products,
    sales,
    star,
    trends,
)
from tillhouse.plans.warehouse.calendar import build_calendar
from tillhouse.sources.database import Database, create_empty_df, read_tables
from tillhouse.sources.sizing import run_in_small_tasks

JANUARY = Period.month(REPORTING_YEAR, 1)
APRIL_TO_SEPTEMBER = Period(date(REPORTING_YEAR, 4, 1), date(REPORTING_YEAR, 9, 30))
MAIN_MAIL_DOMAIN = "mail.example"
DASHBOARD_CLASSES = {**REVENUE_CLASSES, "returned": "refunded"}


# Shared views


def view_customer_orders(spark: SparkSession, source: str) -> DataFrame:
    """Register the `customer_orders` view: orders with customer name and address."""
    df = views.customer_orders(*read_tables(spark, source, ORDERS, CUSTOMERS))
    return views.publish_view(views.CUSTOMER_ORDERS_VIEW, df)


def view_customer_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Register the `customer_kpis` view: dashboard KPIs per customer."""
    df = views.customer_kpis(*read_tables(spark, source, ORDERS, CUSTOMERS))
    return views.publish_view(views.CUSTOMER_KPIS_VIEW, df)


def view_state_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return customer count and confirmed revenue per state from the `customer_kpis` view."""
    return customers.state_revenue(view_customer_kpis(spark, source))


def view_item_details(spark: SparkSession, source: str) -> DataFrame:
    """Register the `item_details` view: order lines with order, product, category and subtotal."""
    df = views.item_details(*_read_with_catalogue(spark, source, ORDER_ITEMS, ORDERS))
    return views.publish_view(views.ITEM_DETAILS_VIEW, df)


def materialize_customer_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the materialized `customer_summary` table so readers can skip the aggregation."""
    shop_db = Database(spark, source)
    kpis_df = views.customer_kpis(*shop_db.read_each(ORDERS, CUSTOMERS))
    return shop_db.open_target(target, (ORDERS, CUSTOMERS)).replace(
        views.CUSTOMER_SUMMARY, kpis_df
    )


def build_revenue_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    classes: Mapping[str, str] = DASHBOARD_CLASSES,
    default_class: str = IN_PROGRESS,
) -> DataFrame:
    """Write order count, buyer count and revenue by month, state and status class.

    The output includes all subtotals.
    """
    shop_db = Database(spark, source)
    metrics_df = dashboard.compute_subtotals(
        *shop_db.read_each(ORDERS, CUSTOMERS), classes, default_class
    )
    return shop_db.open_target(target, (ORDERS, CUSTOMERS)).replace(
        dashboard.DASHBOARD, metrics_df
    )


# Customers


def marketing_customer_list(
    spark: SparkSession,
    source: str,
    states: tuple[str, ...] = ("SP", "MG"),
    signup_year: int = REPORTING_YEAR - 1,
    main_domain: str = MAIN_MAIL_DOMAIN,
) -> DataFrame:
    """Return a campaign list of `signup_year` sign-ups in `states`, with their email type."""
    customers_df = Database(spark, source).read(CUSTOMERS)
    return customers.marketing_list(
        customers_df, states, Period.year(signup_year), main_domain
    )


def customers_by_email_pattern(
    spark: SparkSession,
    source: str,
    pattern: str = f"%@{MAIN_MAIL_DOMAIN}",
    ignore_case: bool = False,
) -> DataFrame:
    """Return customers whose email address matches a LIKE pattern."""
    return customers.filter_by_email_pattern(
        Database(spark, source).read(CUSTOMERS), pattern, ignore_case
    )


def customers_without_email(spark: SparkSession, source: str) -> DataFrame:
    """Return customers who have no email address and need another contact channel."""
    return customers.find_customers_without_email(
        Database(spark, source).read(CUSTOMERS)
    )


def customers_without_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return customers who signed up but never ordered."""
    return customers.find_customers_without_orders(
        *read_tables(spark, source, ORDERS, CUSTOMERS)
    )


def customer_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's order count, spend and tier (new, regular or vip)."""
    return customers.assign_tiers(
        views.customer_kpis(*read_tables(spark, source, ORDERS, CUSTOMERS))
    )


def customer_spend(
    spark: SparkSession, source: str, above: Decimal = Decimal(1000)
) -> DataFrame:
    """Return purchase metrics for customers whose spend on delivered orders exceeds `above`."""
    return customers.find_high_spend_customers(
        *read_tables(spark, source, ORDERS, CUSTOMERS), above
    )


def customers_above_mean_ticket(spark: SparkSession, source: str) -> DataFrame:
    """Return customers whose average delivered order value exceeds the overall average."""
    return customers.find_customers_above_mean_ticket(
        *read_tables(spark, source, ORDERS, CUSTOMERS)
    )


def revenue_at_risk(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's delivered revenue and revenue still at risk of cancellation."""
    return customers.revenue_at_risk(*read_tables(spark, source, ORDERS, CUSTOMERS))


def latest_order_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's most recent order."""
    return customers.get_latest_orders(*read_tables(spark, source, ORDERS, CUSTOMERS))


def first_order_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's first non-cancelled order."""
    return customers.get_first_orders(*read_tables(spark, source, ORDERS, CUSTOMERS))


def cohort_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return cohort retention: monthly buyer count and revenue by first-order month."""
    return customers.cohorts(Database(spark, source).read(ORDERS))


# Catalogue


def stock_valuation(
    spark: SparkSession, source: str, levels: Bands = STOCK_LEVELS
) -> DataFrame:
    """Return each product's stock value at list price, stock level and availability."""
    return products.stock_valuation(Database(spark, source).read(PRODUCTS), levels)


def products_running_low(
    spark: SparkSession,
    source: str,
    price_above: Decimal = Decimal(100),
    stock_below: int = 50,
) -> DataFrame:
    """Return a reorder list of low-stock products priced above `price_above`."""
    return products.find_low_stock_products(
        Database(spark, source).read(PRODUCTS), price_above, stock_below
    )


def catalogue_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return a single-row summary of product count, price range and stock value."""
    return products.summarize_products(Database(spark, source).read(PRODUCTS))


def product_price_bands(
    spark: SparkSession, source: str, bands: Bands = PRICE_BANDS
) -> DataFrame:
    """Return each product's price band and catalogue-wide price rank."""
    return products.assign_price_bands(Database(spark, source).read(PRODUCTS), bands)


def product_shelf_labels(
    spark: SparkSession, source: str, bands: Bands = FINE_PRICE_BANDS
) -> DataFrame:
    """Return each product's storefront labels: price band and availability."""
    return products.shelf_labels(Database(spark, source).read(PRODUCTS), bands)


def products_above_mean_price(spark: SparkSession, source: str) -> DataFrame:
    """Return products priced above the catalogue mean, with the difference from the mean."""
    return products.find_products_above_mean_price(
        Database(spark, source).read(PRODUCTS)
    )


def discount_price_list(
    spark: SparkSession,
    source: str,
    price_above: Decimal = Decimal(100),
    percents: tuple[int, ...] = (10, 15, 20),
) -> DataFrame:
    """Apply the `discounted` SQL function to products priced above `price_above`."""
    return products.discount_list(
        Database(spark, source).read(PRODUCTS), price_above, percents
    )


def products_never_sold(spark: SparkSession, source: str) -> DataFrame:
    """Return products that have never been ordered."""
    return products.find_unsold_products(
        *read_tables(spark, source, ORDER_ITEMS, PRODUCTS)
    )


# Sales by product and category


def category_revenue(
    spark: SparkSession, source: str, period: Period = JANUARY
) -> DataFrame:
    """Return delivered revenue per category in `period` from the shop tables."""
    tables = _read_with_catalogue(spark, source, ORDER_ITEMS, ORDERS)
    return sales.category_revenue(*tables, period)


def categories_above_revenue(
    spark: SparkSession, source: str, above: Decimal = Decimal(500)
) -> DataFrame:
    """Return categories whose all-time delivered revenue exceeds `above`."""
    tables = _read_with_catalogue(spark, source, ORDER_ITEMS, ORDERS)
    return sales.category_revenue(*tables).filter(F.col("revenue") > F.lit(above))


def category_sales_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize delivered sales per category: order count, units, revenue and mean unit price."""
    return _category_summary(spark, source, is_delivered())


def category_demand_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the same metrics as `category_sales_summary` for all non-cancelled orders."""
    return _category_summary(spark, source, ~is_cancelled())


def top_products_by_units(
    spark: SparkSession, source: str, places: int = 3
) -> DataFrame:
    """Return the top products by units ordered."""
    return sales.top_by_units(*_read_with_catalogue(spark, source, ORDER_ITEMS), places)


def top_product_in_month(
    spark: SparkSession, source: str, year: int = REPORTING_YEAR, month: int = 3
) -> DataFrame:
    """Return the product with the highest revenue in a month, excluding cancelled orders."""
    tables = _read_with_catalogue(spark, source, ORDER_ITEMS, ORDERS)
    return sales.top_by_revenue(*tables, Period.month(year, month))


def product_rank_in_category(spark: SparkSession, source: str) -> DataFrame:
    """Rank sold products by revenue within each category."""
    return sales.rank_in_category(*_read_with_catalogue(spark, source, ORDER_ITEMS))


def best_worst_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the sold products with the highest and lowest revenue in each category."""
    return sales.find_best_and_worst_sellers(
        *_read_with_catalogue(spark, source, ORDER_ITEMS)
    )


# Orders and order lines


def orders_in_period(
    spark: SparkSession, source: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Return orders in `period` with the customer name."""
    return orders.get_orders_in_period(
        *read_tables(spark, source, ORDERS, CUSTOMERS), period
    )


def order_lines_in_period(
    spark: SparkSession, source: str, period: Period = SECOND_QUARTER
) -> DataFrame:
    """Return orders in `period` with their line count, one row per order line."""
    tables = read_tables(spark, source, ORDER_ITEMS, ORDERS, CUSTOMERS)
    return orders.get_lines_in_period(*tables, period)


def open_orders_to_chase(
    spark: SparkSession,
    source: str,
    statuses: tuple[str, ...] = (PENDING, APPROVED),
    above: Decimal = Decimal(200),
    since: date = date(REPORTING_YEAR, 3, 1),
) -> DataFrame:
    """Return recent, high-value, unshipped orders for follow-up."""
    return orders.find_follow_up_orders(
        Database(spark, source).read(ORDERS), statuses, above, since
    )


def open_order_ages(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the backlog of orders that are neither delivered nor cancelled, oldest first."""
    return orders.compute_open_order_ages(
        Database(spark, source).read(ORDERS), run_date
    )


def customer_order_listing(spark: SparkSession, source: str) -> DataFrame:
    """Return all customers joined to their orders, including customers with no orders."""
    return orders.list_orders_by_customer(
        *read_tables(spark, source, ORDERS, CUSTOMERS)
    )


def order_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Return all orders with the customer name, including orders with no matching customer."""
    return orders.build_order_ledger(*read_tables(spark, source, ORDERS, CUSTOMERS))


def order_ticket_bands(
    spark: SparkSession, source: str, percent_off: int = 5
) -> DataFrame:
    """Return delivered orders with ticket band and discounted total, using the SQL functions."""
    return orders.assign_ticket_bands(Database(spark, source).read(ORDERS), percent_off)


def order_priority_queue(
    spark: SparkSession,
    source: str,
    high_value_from: Decimal = HIGH_VALUE_THRESHOLD,
    priorities: Mapping[str, str] = LOGISTICS_PRIORITIES,
    classes: Mapping[str, str] = REVENUE_CLASSES,
) -> DataFrame:
    """Return all orders as a numbered work queue with logistics and finance labels."""
    orders_df = Database(spark, source).read(ORDERS)
    return orders.build_priority_queue(orders_df, high_value_from, priorities, classes)


def customer_order_sequence(
    spark: SparkSession, source: str, stages: int = 3
) -> DataFrame:
    """Number each customer's orders oldest-first and newest-first, and assign ntile stages."""
    return orders.number_orders_per_customer(
        *read_tables(spark, source, ORDERS, CUSTOMERS), stages
    )


def order_line_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's status, total units and total line value."""
    return orders.with_line_totals(*read_tables(spark, source, ORDER_ITEMS, ORDERS))


def order_and_customer_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's line totals with the customer's lifetime order count and spend."""
    return orders.with_customer_totals(
        *read_tables(spark, source, ORDER_ITEMS, ORDERS, CUSTOMERS)
    )


def order_line_shares(
    spark: SparkSession, source: str, keep_empty: bool = True
) -> DataFrame:
    """Return each line's share of its order and register the `order_details` SQL function."""
    items_df, orders_df, customers_df, catalogue = _read_with_catalogue(
        spark, source, ORDER_ITEMS, ORDERS, CUSTOMERS
    )
    views.publish_order_details(items_df, catalogue)
    return orders.expand_order_lines(
        items_df, orders_df, customers_df, catalogue, keep_empty
    )


def order_line_details(spark: SparkSession, source: str) -> DataFrame:
    """Expand non-empty orders into lines with a lateral join, as SQL callers do."""
    view_customer_orders(spark, source)
    views.publish_order_lines(*_read_with_catalogue(spark, source, ORDER_ITEMS))
    return spark.sql(
        "SELECT o.order_id, o.customer_name, o.order_date, line.* "
        f"FROM {views.CUSTOMER_ORDERS_VIEW} AS o "
        f"JOIN LATERAL {views.ORDER_LINES.name}(o.order_id) AS line"
    )


def order_product_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's product names as a comma-separated string."""
    return orders.concat_product_names(
        *read_tables(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    )


def order_outliers(spark: SparkSession, source: str, deviations: int = 2) -> DataFrame:
    """Flag orders as suspicious when their total is an outlier for the customer."""
    return orders.flag_order_outliers(
        *read_tables(spark, source, ORDERS, CUSTOMERS), deviations
    )


def order_outliers_repeated(
    spark: SparkSession, source: str, max_passes: int = 5, deviations: int = 2
) -> DataFrame:
    """Detect outlier orders iteratively, including those masked by larger outliers."""
    return orders.find_masked_outliers(
        Database(spark, source).read(ORDERS), max_passes, deviations
    )


# Revenue over time


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return delivered order count and revenue per month."""
    return trends.monthly_revenue(Database(spark, source).read(ORDERS))


def monthly_cumulative_revenue(
    spark: SparkSession, source: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return monthly delivered revenue for `year` with the year-to-date total."""
    return trends.year_to_date(Database(spark, source).read(ORDERS), year)


def monthly_status_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Return delivered, cancelled and pending order metrics, one row per month."""
    return trends.status_pivot(Database(spark, source).read(ORDERS))


def running_revenue(spark: SparkSession, source: str, span: int = 3) -> DataFrame:
    """Return delivered orders with cumulative revenue and a moving average over `span` orders."""
    return trends.running_revenue(Database(spark, source).read(ORDERS), span)


def order_value_changes(spark: SparkSession, source: str) -> DataFrame:
    """Compare each delivered order's total with the previous and next totals."""
    return trends.value_changes(Database(spark, source).read(ORDERS))


# Warehouse


def star_category_revenue(
    spark: SparkSession, source: str, year: int = REPORTING_YEAR, month: int = 1
) -> DataFrame:
    """Return a month's revenue, units and line count per category from the warehouse."""
    warehouse = Database(spark, source)
    facts_df = star.read_facts(warehouse, Period.month(year, month))
    return star.category_revenue(facts_df, warehouse.read(DIM_PRODUCT))


def reconcile_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    year: int = REPORTING_YEAR,
    month: int = 1,
) -> DataFrame:
    """Reconcile a month's category revenue between the shop and the warehouse."""
    return star.reconcile_revenue(
        category_revenue(spark, source, Period.month(year, month)),
        star_category_revenue(spark, warehouse or source, year, month),
    )


def sales_history(
    spark: SparkSession, source: str, period: Period = CALENDAR_PERIOD
) -> DataFrame:
    """Return warehouse sales in `period` with the customer name and city as of load time."""
    warehouse = Database(spark, source)
    facts_df = star.read_facts(warehouse, period)
    return star.sales_history(
        facts_df, warehouse.read(DIM_CUSTOMER), build_calendar(spark, period)
    )


def weekday_revenue(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Return warehouse revenue by quarter and day of week, optionally limited to `period`."""
    warehouse = Database(spark, source)
    calendar_df = (
        warehouse.read(DIM_DATE)
        if warehouse.exists(DIM_DATE)
        else create_empty_df(spark, DIM_DATE)
    )
    return star.weekday_revenue(star.read_facts(warehouse, period), calendar_df)


def top_category_by_state(
    spark: SparkSession, source: str, period: Period = APRIL_TO_SEPTEMBER
) -> DataFrame:
    """Return each state's highest-revenue category in `period` from the warehouse."""
    warehouse = Database(spark, source)
    facts_df = star.read_facts(warehouse, period)
    return star.top_category_by_state(
        facts_df, *warehouse.read_each(DIM_CUSTOMER, DIM_PRODUCT)
    )


def customer_city_at_purchase(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return delivered orders with the customer's address as of the order date."""
    dim_customer_df = Database(spark, warehouse or source).read(DIM_CUSTOMER)
    return star.city_at_purchase(Database(spark, source).read(ORDERS), dim_customer_df)


def _read_with_catalogue(spark: SparkSession, source: str, *tables: Table) -> tuple:
    """Return a DataFrame for each of `tables`, followed by the catalogue."""
    shop_db = Database(spark, source)
    return *shop_db.read_each(*tables), views.Catalogue.read(shop_db)


def _category_summary(
    spark: SparkSession, source: str, is_counted: Column
) -> DataFrame:
    def build_summary(session: SparkSession) -> DataFrame:
        items_df, orders_df, catalogue = _read_with_catalogue(
            session, source, ORDER_ITEMS, ORDERS
        )
        return sales.category_summary(items_df, orders_df.filter(is_counted), catalogue)

    return run_in_small_tasks(
        spark, Database(spark, source).read(ORDER_ITEMS).count(), build_summary
    )
