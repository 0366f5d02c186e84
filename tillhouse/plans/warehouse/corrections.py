"""Correct the append-only fact table with offsetting entries.

A correction has the same order and dimension keys as the facts it adjusts, so reports need no
special handling and a rerun produces no further corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import is_delivered
from tillhouse.functions.money import (
    line_value,
    money_sum,
    coalesce_zero,
    overflows_money,
)
from tillhouse.model.shop import ORDER_ITEMS, ORDERS
from tillhouse.model.table import BIGINT, INT, MONEY_SUM, Field, Table
from tillhouse.model.warehouse import DIM_PRODUCT, FACT_SALES
from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.operators.ordering import with_surrogate_keys
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.warehouse.facts import ORDER_PRODUCT_KEY
from tillhouse.sources.database import Database, Snapshot
from tillhouse.sources.scratch import pin, temporary_pins

# The grain at which facts are aggregated and corrected.
CORRECTION_KEY_COLUMNS = ("order_id", "customer_key", "product_key", "date_key")

# Corrections from the latest run that overflow the fact table's column types.
UNPOSTED_CORRECTIONS = Table(
    "unposted_corrections",
    (
        *map(FACT_SALES.field, CORRECTION_KEY_COLUMNS),
        Field("product_id", BIGINT),
        Field("quantity", BIGINT),
        Field("amount", MONEY_SUM),
    ),
)


def compute_corrections(
    facts: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the `quantity` and `amount` deltas per correction key, where either is nonzero.

    All `lines` for an order and product are allocated to the group containing that pair's first
    fact. Its other groups should total zero. Facts with no order or an unknown product are ignored.
    """
    booked_totals = pin(
        facts.filter(F.col("order_id").isNotNull())
        .groupBy(*CORRECTION_KEY_COLUMNS)
        .agg(
            F.min("sale_key").alias("first_key"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("booked_quantity"),
            coalesce_zero(money_sum("amount")).alias("booked_amount"),
        )
        .join(products.select("product_key", "product_id"), "product_key")
    )
    source_sales = lines.select(
        *ORDER_PRODUCT_KEY, "quantity", line_value().alias("amount")
    )
    expected_totals = (
        union_by_name(
            [booked_totals.select(*ORDER_PRODUCT_KEY, "first_key"), source_sales]
        )
        .groupBy(*ORDER_PRODUCT_KEY)
        .agg(
            F.min("first_key").alias("first_key"),
            F.sum("quantity").alias("quantity"),
            money_sum("amount").alias("amount"),
        )
        .filter(F.col("first_key").isNotNull())
    )
    deltas = lookup(
        booked_totals, expected_totals.drop(*ORDER_PRODUCT_KEY), "first_key", "left"
    ).select(
        *CORRECTION_KEY_COLUMNS,
        "product_id",
        (F.coalesce("quantity", F.lit(0)) - F.col("booked_quantity")).alias("quantity"),
        (coalesce_zero("amount") - F.col("booked_amount")).alias("amount"),
    )
    return deltas.filter((F.col("quantity") != 0) | (F.col("amount") != 0))


def post_corrections(shop: Snapshot, warehouse: Database) -> DataFrame:
    """Append corrections to the fact table and quarantine those that overflow, in one commit.

    Returns all corrections with a `posted` flag and, for posted rows, a `sale_key`.
    """
    orders, items = shop.read_each(ORDERS, ORDER_ITEMS)
    lines = items.join(orders.filter(is_delivered()), "order_id", "left_semi")
    fits_schema = F.col("quantity").try_cast(INT).isNotNull() & ~overflows_money(
        "amount"
    )
    with temporary_pins() as retain, warehouse.begin() as txn:
        facts, products = txn.read_each(FACT_SALES, DIM_PRODUCT)
        deltas = pin(
            compute_corrections(facts, products, lines).withColumn(
                "posted", fits_schema
            )
        )
        keyed = with_surrogate_keys(
            deltas.filter("posted"), CORRECTION_KEY_COLUMNS[::-1], FACT_SALES.key, facts
        )
        corrections = retain(union_by_name([keyed, deltas.filter(~F.col("posted"))]))
        written = {
            FACT_SALES: txn.append(FACT_SALES, corrections.filter("posted")),
            UNPOSTED_CORRECTIONS: txn.replace(
                UNPOSTED_CORRECTIONS, deltas.filter(~F.col("posted"))
            ),
        }
    RunLog(warehouse, "post_corrections").record(written)
    return corrections
