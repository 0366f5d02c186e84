"""Entry points for the streaming jobs.

Each job streams one table under `source`, processes the data that is new to its `target`, and
stops. Run it again to ingest files added since. A micro-batch reads at most about `batch_bytes`,
and the full table is split into at least `min_batches` batches. Without a target, all output goes
to new scratch space.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import CALENDAR_PERIOD, RUN_DATE
from tillhouse.functions.dates import Period
from tillhouse.model.feeds import CUSTOMER_CHANGES, SALE_REQUESTS
from tillhouse.model.shop import CUSTOMERS, ORDER_ITEMS, ORDER_TABLES, ORDERS, PRODUCTS
from tillhouse.model.warehouse import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    FACT_SALES_WITH_ITEM_ID,
)
from tillhouse.plans.shop.sales import REGISTERED, SALE_JOURNAL
from tillhouse.plans.warehouse.load import prepare_warehouse
from tillhouse.sources.database import Database
from tillhouse.streaming import customers, facts, revenue, sales
from tillhouse.streaming.source import BATCH_BYTES, MIN_BATCHES, consume_table_stream


def stream_register_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    min_batches: int = MIN_BATCHES,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Process each streamed sale request exactly once and return the registered sales."""
    source_db = Database(spark, source)
    shop = source_db.open_target(
        target, (SALE_REQUESTS, CUSTOMERS, PRODUCTS), copies=ORDER_TABLES
    )
    shop.create(SALE_JOURNAL)
    backlog = source_db.read(SALE_REQUESTS)
    writer = partial(
        sales.registration_writer, shop=shop, run_date=run_date, backlog=backlog
    )
    consume_table_stream(
        source_db, SALE_REQUESTS, shop, sales.STREAM, writer, batch_bytes, min_batches
    )
    registered_sales = shop.read(SALE_JOURNAL).filter(F.col("outcome") == REGISTERED)
    return registered_sales.select(
        "order_id",
        "request_id",
        "customer_id",
        "order_date",
        "status",
        "total",
        "item_id",
        "product_id",
        "quantity",
        "price",
    )


def stream_merge_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Upsert streamed changes, which may arrive out of order, into the current customers table."""
    shop = Database(spark, source)
    target_db = shop.open_target(target, (CUSTOMERS, CUSTOMER_CHANGES))
    customers.seed(target_db, shop.read(CUSTOMERS))
    writer = partial(customers.merge_writer, database=target_db)
    consume_table_stream(
        shop,
        CUSTOMER_CHANGES,
        target_db,
        customers.STREAM_NAME,
        writer,
        batch_bytes,
        min_batches,
    )
    return customers.read_current_customers(target_db)


def stream_fact_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    min_batches: int = MIN_BATCHES,
    calendar: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Append streamed order lines to the fact table and return the facts loaded by the stream."""
    shop = Database(spark, source)
    input_tables = (*ORDER_TABLES, DIM_CUSTOMER, DIM_PRODUCT)
    warehouse = shop.open_target(target, input_tables, copies=[FACT_SALES])
    prepare_warehouse(warehouse, calendar)
    writer = partial(facts.fact_writer, shop_root=source, warehouse=warehouse)
    consume_table_stream(
        shop, ORDER_ITEMS, warehouse, facts.STREAM, writer, batch_bytes, min_batches
    )
    streamed_facts = warehouse.read(FACT_SALES_WITH_ITEM_ID).filter(
        F.col("item_id").isNotNull()
    )
    return streamed_facts.select(
        "item_id",
        "order_id",
        "customer_key",
        "product_key",
        "date_key",
        "quantity",
        "amount",
    )


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Update the dashboard's daily revenue from streamed orders, including late-arriving ones."""
    shop = Database(revenue.create_small_state_session(spark), source)
    target_db = shop.open_target(target, [ORDERS])
    target_db.create(revenue.DAILY_REVENUE)
    writer = partial(revenue.revenue_writer, database=target_db)
    consume_table_stream(
        shop, ORDERS, target_db, revenue.STREAM, writer, batch_bytes, min_batches
    )
    return Database(spark, target_db.folder.uri).read(revenue.DAILY_REVENUE)
