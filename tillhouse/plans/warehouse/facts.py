"""Load delivered order lines into the sales fact table.

A line is a row with `item_id`, `order_id`, `customer_id`, `product_id`, `order_date`, `quantity`
and `amount`. Its dimension keys resolve to the versions that are active at load time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, is_distinct_from, first_matching_label
from tillhouse.functions.dates import date_key
from tillhouse.functions.money import as_money, overflows_money
from tillhouse.model.table import BIGINT, DATE, INT, LINE_VALUE, TEXT, Field, Table
from tillhouse.model.warehouse import (
    CUSTOMER_DIMENSION,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    PRODUCT_DIMENSION,
    FACT_SALES_WITH_ITEM_ID,
)
from tillhouse.operators.joins import (
    flag_matches,
    flag_possible_matches,
    lookup,
    prefilter_by_keys,
    shuffled,
    union_by_name,
)
from tillhouse.operators.ordering import with_surrogate_keys
from tillhouse.operators.versions import get_active_keys
from tillhouse.sources.database import Transaction
from tillhouse.sources.scratch import pin
from tillhouse.sources.threads import run_concurrently

LOADED = "loaded"
ALREADY_LOADED = "already_loaded"
# Order-level columns are adjacent to improve shuffle compression.
LINE_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "item_id",
    "product_id",
    "quantity",
    "amount",
)
# Business key used to detect sales that are already loaded.
ORDER_PRODUCT_KEY = ("order_id", "product_id")
# Assigning keys in this order limits the months each task writes and clusters the files by date.
SALE_KEY_SORT_COLUMNS = ("date_key", "item_id")

# Quarantine for rejected lines, with all columns needed for a retry. Rows remain until loaded.
UNLOADED_LINES = Table(
    "unloaded_lines",
    (
        Field("item_id", BIGINT, required=True),
        Field("order_id", BIGINT, required=True),
        Field("customer_id", BIGINT),
        Field("product_id", BIGINT),
        Field("order_date", DATE),
        Field("customer_key", BIGINT),
        Field("product_key", BIGINT),
        Field("date_key", INT),
        Field("quantity", INT),
        Field("amount", LINE_VALUE),
        Field("outcome", TEXT, required=True),
    ),
    key="item_id",
)


@dataclass(frozen=True)
class FactLoadResult:
    """The per-line `outcomes` of a load and the rows written to the fact and quarantine tables."""

    outcomes: DataFrame
    new_facts: DataFrame
    newly_set_aside: DataFrame

    @property
    def written(self) -> dict[Table, DataFrame]:
        return {FACT_SALES: self.new_facts, UNLOADED_LINES: self.newly_set_aside}


def find_new_order_products(
    lines: DataFrame, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the order-product pairs in `lines` that are not in `facts` under any product version.

    Comparing surrogate keys instead would reload old sales after every price change. The facts are
    shuffled twice: once to look up `product_id` and once to aggregate with the lines. Partial
    aggregation reduces hot keys on both sides before the second shuffle.
    """
    loaded_sales = facts.filter(F.col("order_id").isNotNull()).join(
        shuffled(products), "product_key"
    )
    return (
        loaded_sales.select(*ORDER_PRODUCT_KEY, F.lit(True).alias("is_sold"))
        .union(lines.select(*ORDER_PRODUCT_KEY, F.lit(False)))
        .groupBy(*ORDER_PRODUCT_KEY)
        .agg(F.max("is_sold").alias("is_sold"))
        .filter(~F.col("is_sold"))
        .drop("is_sold")
    )


def flag_loaded_lines(
    lines: DataFrame, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Add `is_loaded`, which is false for lines matching a pair from `find_new_order_products`.

    Lines outside the `order_id` range of `facts` are new. Most lines within the range are already
    loaded, so only those that may match a new pair are shuffled for an exact check.
    """
    min_order_id, max_order_id = facts.agg(F.min("order_id"), F.max("order_id")).first()
    if min_order_id is None:
        return lines.withColumn("is_loaded", F.lit(False))
    in_range = F.col("order_id").isNotNull() & F.col("order_id").between(
        min_order_id, max_order_id
    )
    new_pairs = pin(find_new_order_products(lines.filter(in_range), facts, products))
    screened = flag_possible_matches(lines, new_pairs, ORDER_PRODUCT_KEY, "may_be_new")
    is_candidate = in_range & F.col("may_be_new")
    flagged = flag_matches(
        screened.filter(is_candidate), shuffled(new_pairs), ORDER_PRODUCT_KEY, "is_new"
    )
    checked = flagged.select(*lines.columns, (~F.col("is_new")).alias("is_loaded"))
    return checked.union(
        screened.filter(~is_candidate).select(*lines.columns, in_range)
    )


def classify_lines(
    flagged: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Look up dimension keys and assign an `outcome` to each line from `flag_loaded_lines`.

    Products are joined first: keys and amounts sorted by product compress well in the next shuffle.
    """
    keyed = flagged.select(*LINE_COLUMNS, "is_loaded")
    for versions, dimension in (
        (products, PRODUCT_DIMENSION),
        (customers, CUSTOMER_DIMENSION),
    ):
        active_keys = shuffled(get_active_keys(versions, dimension))
        keyed = lookup(keyed, active_keys, dimension.member_id, "left")
    # Safe to broadcast: the calendar has one row per day regardless of sales volume.
    date_keys = F.broadcast(calendar.select("date_key"))
    outcome = first_matching_label(
        {
            ALREADY_LOADED: F.col("is_loaded"),
            "no_customer": F.col("customer_key").isNull(),
            "no_product": F.col("product_key").isNull(),
            "no_date": F.col("date_key").isNull(),
            "overflow": overflows_money("amount"),
        },
        otherwise=LOADED,
    )
    joined = keyed.join(date_keys, date_key("order_date") == F.col("date_key"), "left")
    return joined.withColumn("outcome", outcome).select(*UNLOADED_LINES.columns)


def assign_sale_keys(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign the next available `sale_key` values to loadable lines."""
    return with_surrogate_keys(
        lines, SALE_KEY_SORT_COLUMNS, FACT_SALES.key, facts, dense=True
    )


def filter_loadable_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == LOADED)


def to_fact_rows(classified: DataFrame) -> DataFrame:
    """Select `item_id` and the fact columns from the loadable lines."""
    columns = (
        "item_id",
        "order_id",
        "date_key",
        "customer_key",
        "product_key",
        "quantity",
    )
    return filter_loadable_lines(classified).select(
        *columns, as_money("amount").alias("amount")
    )


def filter_unloadable_lines(classified: DataFrame) -> DataFrame:
    """Return the lines that are neither loadable nor already loaded."""
    return classified.filter(~F.col("outcome").isin(LOADED, ALREADY_LOADED))


def quarantine_unloadable_lines(txn: Transaction, classified: DataFrame) -> DataFrame:
    """Update `unloaded_lines` from pinned, classified lines and return the inserted rows.

    Unchanged rejected lines stay in place. The table is rewritten only if a quarantined line has
    been loaded or has changed. Full rows are compared only if both sides share an `item_id`.
    """
    txn.create(UNLOADED_LINES)
    quarantined = txn.read(UNLOADED_LINES).alias("old")
    incoming = classified.filter(F.col("outcome") != ALREADY_LOADED).alias("new")
    if quarantined.join(shuffled(incoming), "item_id", "left_semi").isEmpty():
        return txn.append(UNLOADED_LINES, filter_unloadable_lines(classified))
    is_outdated = (F.col("old.item_id") == F.col("new.item_id")) & any_of(
        is_distinct_from(f"old.{name}", f"new.{name}")
        for name in UNLOADED_LINES.columns
    )
    if not quarantined.join(incoming, is_outdated, "left_semi").isEmpty():
        quarantined = txn.replace(
            UNLOADED_LINES, quarantined.join(incoming, is_outdated, "left_anti")
        )
    existing = prefilter_by_keys(quarantined, classified, "item_id")
    return txn.append(
        UNLOADED_LINES,
        filter_unloadable_lines(classified).join(existing, "item_id", "left_anti"),
    )


def load_lines(
    txn: Transaction, lines: DataFrame, report_loaded: bool = False
) -> FactLoadResult:
    """Append new facts from materialized `lines` and quarantine the lines that cannot be loaded.

    Lines that are already loaded skip the dimension lookups unless `report_loaded` is true.
    """
    facts, customers, products = txn.read_each(FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT)
    flagged = flag_loaded_lines(lines, facts, products)
    if not report_loaded:
        flagged = flagged.filter(~F.col("is_loaded"))
    classified = pin(
        classify_lines(flagged, customers, products, txn.read(DIM_DATE)), dense=True
    )
    written = run_concurrently(
        txn.spark,
        lambda: txn.append(
            FACT_SALES, assign_sale_keys(to_fact_rows(classified), facts)
        ),
        lambda: quarantine_unloadable_lines(txn, classified),
    )
    return FactLoadResult(classified, *written)


def retry_quarantined_lines(txn: Transaction) -> DataFrame:
    """Retry loading quarantined lines. Returns each with its `outcome` and, if loaded, `sale_key`.

    All are treated as not yet loaded, even if a fact exists for the same order and product.
    """
    lines = txn.read(UNLOADED_LINES).drop("customer_key", "product_key", "date_key")
    dimensions = txn.read_each(DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE)
    classified = pin(
        classify_lines(lines.withColumn("is_loaded", F.lit(False)), *dimensions),
        dense=True,
    )
    keyed = assign_sale_keys(filter_loadable_lines(classified), txn.read(FACT_SALES))
    txn.append(FACT_SALES_WITH_ITEM_ID, keyed)
    return union_by_name(
        [keyed, txn.replace(UNLOADED_LINES, filter_unloadable_lines(classified))]
    )
