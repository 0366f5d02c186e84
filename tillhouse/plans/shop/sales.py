"""Register single-line sales as approved orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of
from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import as_money, line_value
from tillhouse.model.feeds import SALE_REQUESTS
from tillhouse.model.shop import APPROVED, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.plans.shop.requests import (
    OUTCOME,
    flag_duplicate_requests,
    flag_existing_keys,
    key_exists,
    filter_unprocessed_requests,
    with_faults,
)
from tillhouse.sources.database import Snapshot, Transaction
from tillhouse.sources.scratch import pin, temporary_pins

REGISTERED = "registered"
# The `item_id` of a sale's single line is its `order_id` multiplied by this factor.
ITEM_ID_FACTOR = 10

REQUIRED_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "price")
DERIVED_FIELDS = (
    ORDER_ITEMS.field("item_id"),
    *map(ORDERS.field, ("order_date", "status", "total")),
)

# All processed requests. The derived columns are null unless the sale was registered.
SALE_JOURNAL = SALE_REQUESTS.extended(*DERIVED_FIELDS, OUTCOME, name="sale_journal")
REJECTED_SALES = SALE_REQUESTS.extended(OUTCOME, name="rejected_sale_requests")


@temporary_pins()
def register_sales(change: Transaction, requests: DataFrame, run_date: date) -> None:
    """Insert an order and its line for each valid request, and quarantine the rest.

    Requests are deduplicated by `request_id`, and those processed by an earlier run are skipped.
    """
    new_requests = filter_unprocessed_requests(
        change, requests.dropDuplicates(["request_id"]), SALE_JOURNAL
    )
    journal_rows = change.append(
        SALE_JOURNAL, validate_sales(new_requests, change, run_date)
    )
    is_registered = F.col("outcome") == REGISTERED
    change.append_each(
        {
            ORDERS: journal_rows.filter(is_registered),
            ORDER_ITEMS: journal_rows.filter(is_registered).withColumnRenamed(
                "price", "unit_price"
            ),
            REJECTED_SALES: journal_rows.filter(~is_registered),
        }
    )


def validate_sales(requests: DataFrame, shop: Snapshot, run_date: date) -> DataFrame:
    """Return journal rows for deduplicated requests. Rejected requests do not reserve order ids."""
    sales = requests.withColumns(
        {
            "item_id": F.try_multiply("order_id", F.lit(ITEM_ID_FACTOR)),
            "order_date": date_literal(run_date),
            "status": F.lit(APPROVED),
            "total": as_money(line_value("quantity", "price")),
            "fault": F.when(
                any_of(F.isnull(name) for name in REQUIRED_COLUMNS), "missing_value"
            ),
        }
    )
    validated = with_faults(
        flag_existing_keys(sales, shop, ORDERS, CUSTOMERS, ORDER_ITEMS, PRODUCTS),
        overflow=F.isnull("total") | F.isnull("item_id"),
        order_exists=key_exists(ORDERS),
        unknown_customer=~key_exists(CUSTOMERS),
        item_exists=key_exists(ORDER_ITEMS),
        bad_quantity=F.col("quantity") <= 0,
        unknown_product=~key_exists(PRODUCTS),
    )
    resolved = flag_duplicate_requests(pin(validated), "order_id", "duplicate_order")
    derived_columns = {
        field.name: F.when(F.isnull("fault"), F.col(field.name))
        for field in DERIVED_FIELDS
    }
    return resolved.withColumns(
        {**derived_columns, "outcome": F.coalesce("fault", F.lit(REGISTERED))}
    )
