"""Insert orders with their lines, applying each batch of requests atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import line_value, money_sum, overflows_money
from tillhouse.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, STATUSES
from tillhouse.model.table import BIGINT, MONEY_SUM, Field, Table
from tillhouse.operators.claims import find_losing_claimants
from tillhouse.operators.joins import flag_matches, union_by_name
from tillhouse.plans.shop.requests import (
    OUTCOME,
    REJECTED_REQUESTS,
    build_quarantine_rows,
    flag_existing_keys,
    key_exists,
    filter_unprocessed_requests,
    targets_any_table,
    parse_requests,
    with_faults,
)
from tillhouse.plans.views import line_totals
from tillhouse.sources.database import Database, Snapshot
from tillhouse.sources.scratch import pin, temporary_pins

COMMITTED = "committed"

BATCH_JOURNAL = Table(
    "order_batch_journal",
    (
        Field("batch_id", BIGINT, required=True),
        Field("order_rows", BIGINT, required=True),
        Field("line_rows", BIGINT, required=True),
        Field("batch_total", MONEY_SUM),
        OUTCOME,
    ),
    key="batch_id",
)


@temporary_pins()
def commit_batches(shop: Database, requests: DataFrame) -> DataFrame:
    """Insert valid batches with computed totals and quarantine the rest. Returns the journal.

    Orders, lines, journal and quarantine are committed together.
    """
    with shop.begin() as txn:
        new_requests = filter_unprocessed_requests(
            txn, requests.filter(targets_any_table(ORDERS, ORDER_ITEMS)), BATCH_JOURNAL
        )
        validated_rows = pin(_validate_rows(new_requests, txn))
        journal_rows = txn.append(BATCH_JOURNAL, _validate_batches(validated_rows))

        is_committed = F.col("outcome") == COMMITTED
        accepted = validated_rows.join(
            journal_rows.filter(is_committed), "batch_id", "left_semi"
        )
        lines = accepted.filter(~F.col("is_order"))
        orders = accepted.filter("is_order").join(
            line_totals(lines), "order_id", "left"
        )
        txn.append_each(
            {
                ORDERS: orders.withColumnRenamed("line_value", "total"),
                ORDER_ITEMS: lines,
                REJECTED_REQUESTS: build_quarantine_rows(
                    journal_rows.filter(~is_committed), new_requests, "batch_id"
                ),
            }
        )
    return shop.read(BATCH_JOURNAL)


def _validate_rows(requests: DataFrame, shop: Snapshot) -> DataFrame:
    """Parse and union order and line requests, setting `fault` from row-level checks."""
    orders = with_faults(
        flag_existing_keys(parse_requests(requests, ORDERS), shop, CUSTOMERS, ORDERS),
        bad_status=~F.col("status").isin(*STATUSES),
        unknown_customer=~key_exists(CUSTOMERS),
        order_exists=key_exists(ORDERS),
    )
    lines = with_faults(
        flag_existing_keys(
            parse_requests(requests, ORDER_ITEMS), shop, PRODUCTS, ORDER_ITEMS
        ),
        bad_quantity=F.col("quantity") <= 0,
        unknown_product=~key_exists(PRODUCTS),
        item_exists=key_exists(ORDER_ITEMS),
    )
    return union_by_name(
        [
            orders.withColumn("is_order", F.lit(True)),
            lines.withColumn("is_order", F.lit(False)),
        ]
    )


def _validate_batches(validated_rows: DataFrame) -> DataFrame:
    """Return one journal row per batch, as if batches were applied in ascending `batch_id` order."""
    row_key = F.when(
        F.col("is_order"), F.concat_ws("=", F.lit("order"), "order_id")
    ).otherwise(F.concat_ws("=", F.lit("item"), "item_id"))
    batch_keys = validated_rows.select("batch_id", row_key.alias("claim"))
    duplicate_keys = (
        batch_keys.groupBy("batch_id", "claim").count().filter(F.col("count") > 1)
    )
    check_results = union_by_name(
        [
            _validate_orders(validated_rows),
            duplicate_keys.select("batch_id", F.lit("repeated_id").alias("fault")),
        ]
    )
    batches = pin(
        check_results.groupBy("batch_id").agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum("line_rows").alias("line_rows"),
            money_sum("total").alias("batch_total"),
            F.min("fault").alias("fault"),
        )
    )

    is_valid = F.col("fault").isNull()
    claims = batch_keys.join(batches.filter(is_valid), "batch_id", "left_semi").toDF(
        "claimant", "claim"
    )
    conflicting_batches = find_losing_claimants(claims).toDF("batch_id")
    resolved = with_faults(
        flag_matches(batches, conflicting_batches, "batch_id", "lost"),
        id_taken=F.col("lost"),
    )
    return resolved.withColumns(
        {
            "batch_total": F.when(is_valid, F.col("batch_total")),
            "outcome": F.coalesce("fault", F.lit(COMMITTED)),
        }
    )


def _validate_orders(validated_rows: DataFrame) -> DataFrame:
    """Return one row per batch and order id, with its total and any row- or order-level fault."""
    order_stats = validated_rows.groupBy("batch_id", "order_id").agg(
        F.count_if("is_order").alias("order_rows"),
        F.count_if(~F.col("is_order")).alias("line_rows"),
        money_sum(line_value()).alias("total"),
        F.min("fault").alias("fault"),
    )
    return with_faults(
        order_stats,
        order_not_in_batch=F.col("order_rows") == 0,
        overflow=overflows_money("total"),
    )
