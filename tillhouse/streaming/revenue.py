"""Maintain daily revenue aggregates from the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.measures import (
    confirmed_revenue,
    lost_revenue,
    order_count,
    pending_orders,
)
from tillhouse.model.table import BIGINT, DATE, MONEY_SUM, Field, Table
from tillhouse.sources.database import Database, Transaction
from tillhouse.streaming.sink import exactly_once

STREAM = "daily_revenue"
STATE_PARTITIONS = 4

DAILY_REVENUE = Table(
    "daily_revenue",
    (
        Field("order_date", DATE, required=True),
        Field("order_count", BIGINT, required=True),
        Field("confirmed_revenue", MONEY_SUM, required=True),
        Field("lost_revenue", MONEY_SUM, required=True),
        Field("pending_orders", BIGINT, required=True),
    ),
    key="order_date",
)


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session with few shuffle partitions for reading the order stream.

    Spark opens one state store per shuffle partition. Clusters are configured with thousands of
    partitions, nearly all of which would be empty with only one row per day.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(STATE_PARTITIONS))
    return session


def revenue_writer(orders: DataFrame, database: Database) -> DataStreamWriter:
    """Build a writer that overwrites the daily revenue table after every micro-batch.

    There is no watermark, so an order counts toward its order date however late it arrives. This
    is cheap because the state, like the table, holds only one row per day.
    """

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.replace(DAILY_REVENUE, batch)

    daily_totals = orders.groupBy("order_date").agg(
        order_count(), confirmed_revenue(), lost_revenue(), pending_orders()
    )
    return exactly_once(daily_totals, database, STREAM, write_batch).outputMode(
        "complete"
    )
