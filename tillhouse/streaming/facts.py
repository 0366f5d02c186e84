"""Append streamed order lines to the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.measures import is_delivered
from tillhouse.functions.money import line_value
from tillhouse.model.shop import ORDERS
from tillhouse.model.warehouse import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES_WITH_ITEM_ID,
)
from tillhouse.operators.joins import prefilter_if_broadcastable, shuffled
from tillhouse.operators.ordering import with_row_number
from tillhouse.plans.warehouse import facts
from tillhouse.sources.database import Database, Transaction
from tillhouse.sources.scratch import pin
from tillhouse.sources.threads import run_concurrently
from tillhouse.streaming.sink import exactly_once

STREAM = "fact_load"


def fact_writer(
    items: DataFrame, shop_root: str, warehouse: Database
) -> DataStreamWriter:
    """Build a writer that loads the lines of delivered orders and quarantines unloadable ones.

    Replayed lines are deduplicated by `item_id`. Otherwise, only batch-loaded facts mark a line as
    already loaded, so repeated products in an order are all loaded even if their lines arrive in
    different micro-batches. A line that arrives before its order is delivered is left to the
    batch load.

    Each batch commits its maximum sale key, so the keys are scanned only after another job's write.
    """

    def load_batch(txn: Transaction, batch: DataFrame) -> None:
        # Order ids increase over time, so pushing down this range skips most orders and facts.
        min_order_id, max_order_id = batch.agg(
            F.min("order_id"), F.max("order_id")
        ).first()
        in_order_range = F.col("order_id").between(min_order_id, max_order_id)
        orders = (
            Database(txn.spark, shop_root)
            .read(ORDERS)
            .filter(in_order_range & is_delivered())
        )
        existing_facts = txn.read(FACT_SALES_WITH_ITEM_ID).filter(in_order_range)
        has_item_id = F.col("item_id").isNotNull()
        delivered = _deduplicate_new_lines(
            batch, existing_facts.filter(has_item_id)
        ).join(shuffled(orders), "order_id")
        lines = pin(
            delivered.withColumn("amount", line_value()).select(*facts.LINE_COLUMNS),
            dense=True,
        )

        # For a small batch, prefiltering means the existing tables are scanned but not shuffled.
        batch_loaded_facts = prefilter_if_broadcastable(
            existing_facts.filter(~has_item_id), lines, "order_id"
        )
        customers = prefilter_if_broadcastable(
            txn.read(DIM_CUSTOMER), lines, "customer_id"
        )
        products = prefilter_if_broadcastable(
            txn.read(DIM_PRODUCT), lines, "product_id"
        )

        new_lines = facts.flag_loaded_lines(lines, batch_loaded_facts, products).filter(
            ~F.col("is_loaded")
        )
        classified_lines = pin(
            facts.classify_lines(new_lines, customers, products, txn.read(DIM_DATE)),
            dense=True,
        )
        run_concurrently(
            txn.spark,
            lambda: _append_facts(txn, facts.to_fact_rows(classified_lines)),
            lambda: facts.quarantine_unloadable_lines(txn, classified_lines),
        )

    with warehouse.begin() as txn:
        txn.note_highest_key(
            FACT_SALES_WITH_ITEM_ID, txn.highest_key(FACT_SALES_WITH_ITEM_ID)
        )
    return exactly_once(
        items,
        warehouse,
        STREAM,
        load_batch,
        (FACT_SALES_WITH_ITEM_ID, facts.UNLOADED_LINES),
    )


def _deduplicate_new_lines(batch: DataFrame, streamed_facts: DataFrame) -> DataFrame:
    """Return one line per `item_id` that is not already in `streamed_facts`.

    If there are no duplicates, only the ids are shuffled.
    """
    loaded_ids = streamed_facts.select("item_id")
    id_counts = batch.select("item_id").union(loaded_ids).groupBy("item_id").count()
    if id_counts.filter(F.col("count") > 1).isEmpty():
        return batch
    # Use a left join and filter, because Spark would push an anti join below the deduplication.
    loaded_flags = shuffled(loaded_ids.withColumn("_known", F.lit(True)))
    flagged_lines = batch.dropDuplicates(["item_id"]).join(
        loaded_flags, "item_id", "left"
    )
    return flagged_lines.filter(F.col("_known").isNull()).drop("_known")


def _append_facts(txn: Transaction, lines: DataFrame) -> None:
    max_key = txn.highest_key(FACT_SALES_WITH_ITEM_ID)
    numbered_lines = with_row_number(
        lines, facts.SALE_KEY_SORT_COLUMNS, "sale_key", dense=True
    )
    new_facts = numbered_lines.withColumn("sale_key", F.col("sale_key") + max_key)
    appended_facts = txn.append(FACT_SALES_WITH_ITEM_ID, new_facts)
    txn.note_highest_key(FACT_SALES_WITH_ITEM_ID, max_key + appended_facts.count())
