"""Ad hoc Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.feeds import FEEDS
from tillhouse.model.shop import SHOP_TABLES
from tillhouse.model.warehouse import DIM_DATE, PERSISTENT_TABLES, STG_ORDERS, STG_SALES
from tillhouse.plans import views
from tillhouse.sources.database import Database, Snapshot

PUBLISHED_TABLES = (
    *SHOP_TABLES,
    *FEEDS,
    STG_ORDERS,
    STG_SALES,
    DIM_DATE,
    *PERSISTENT_TABLES,
)


def publish(database: Snapshot) -> None:
    """Register the database's tables in the session, plus views and functions for a shop."""
    existing_tables = [table for table in PUBLISHED_TABLES if database.exists(table)]
    for table in existing_tables:
        views.publish_view(table.name, database.read(table))
    if set(SHOP_TABLES) <= set(existing_tables):
        views.publish_all(database)


def run_sql(
    spark: SparkSession, source: str, statement: str, warehouse: str | None = None
) -> DataFrame:
    """Run a SQL query over the tables, the shared views and the business functions."""
    for root in filter(None, (source, warehouse)):
        publish(Database(spark, root))
    return spark.sql(statement)
