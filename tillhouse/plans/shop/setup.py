"""Full load that rebuilds the shop tables from source data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.shop import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from tillhouse.model.table import TEXT_LIST, Field, Table
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.rules import RuleSet
from tillhouse.sources.database import Database, Snapshot, Transaction
from tillhouse.sources.scratch import temporary_pins
from tillhouse.sources.threads import run_concurrently

# Dependency order: foreign keys only reference tables in earlier stages.
LOAD_STAGES = ((CATEGORIES, CUSTOMERS), (PRODUCTS, ORDERS), (ORDER_ITEMS,))
BROKEN_RULES = Field("broken_rules", TEXT_LIST)


def get_quarantine_table(table: Table) -> Table:
    """Return the table for rows rejected by the load, with the names of the rules they violate."""
    return table.extended(BROKEN_RULES, name=f"rejected_{table.name}", key=None)


@temporary_pins()
def load_shop(source: Snapshot, shop: Database, rules: RuleSet) -> None:
    """Overwrite all shop tables with the rows of `source` that satisfy `rules`, in one commit.

    Parent tables are written first and foreign keys are checked against the loaded rows, so
    rejections cascade to child rows. Each row is validated once and written once.
    """

    def load_table(table: Table, txn: Transaction) -> None:
        flagged = rules.flag(table, source.read(table), txn.read)
        txn.split(
            flagged, F.size("broken_rules") > 0, table, get_quarantine_table(table)
        )

    with shop.begin() as txn:
        for stage in LOAD_STAGES:
            run_concurrently(
                shop.spark, *(partial(load_table, table, txn) for table in stage)
            )


def summarize_load(source: Snapshot, shop: Snapshot) -> DataFrame:
    """Return the input, loaded and rejected row counts for each table."""

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    return union_by_name(
        source.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("input_rows"),
            count_rows(shop.read(table)).alias("loaded_rows"),
            count_rows(shop.read(get_quarantine_table(table))).alias("rejected_rows"),
        )
        for table in SHOP_TABLES
    )
