"""Schemas for the inbound feeds of changes and requests from upstream systems.

The change and sale feeds have at-least-once delivery: rows that share an id are duplicates.
"""

from tillhouse.model.table import (
    BIGINT,
    INT,
    MONEY,
    TEXT,
    TEXT_LIST,
    TIMESTAMP,
    Field,
    Table,
)

# Ordering columns for changes: a change supersedes any that sorts before it.
CHANGE_ORDER = ("changed_at", "change_id")

CUSTOMER_CHANGES = Table(
    "customer_changes",
    (
        Field("change_id", BIGINT, required=True),
        Field("customer_id", BIGINT),
        Field("customer_name", TEXT),
        Field("city", TEXT),
        Field("state_code", TEXT),
        Field("changed_at", TIMESTAMP, required=True),
    ),
    key="change_id",
)

PRODUCT_CHANGES = Table(
    "product_changes",
    (
        Field("change_id", BIGINT, required=True),
        Field("product_id", BIGINT),
        Field("product_name", TEXT),
        Field("category_name", TEXT),
        Field("price", MONEY),
        Field("changed_at", TIMESTAMP, required=True),
    ),
    key="change_id",
)

SALE_REQUESTS = Table(
    "sale_requests",
    (
        Field("request_id", BIGINT, required=True),
        Field("order_id", BIGINT),
        Field("customer_id", BIGINT),
        Field("product_id", BIGINT),
        Field("quantity", INT),
        Field("price", MONEY),
        Field("requested_at", TIMESTAMP, required=True),
    ),
    key="request_id",
)

# Each request is one row to insert into `target_table`. All values except the ids are raw input
# strings. `omitted_columns` distinguishes an omitted column from an explicit null.
INSERT_REQUESTS = Table(
    "insert_requests",
    (
        Field("request_id", BIGINT, required=True),
        Field("batch_id", BIGINT, required=True),
        Field("target_table", TEXT, required=True),
        Field("customer_id", BIGINT),
        Field("customer_name", TEXT),
        Field("email", TEXT),
        Field("city", TEXT),
        Field("state_code", TEXT),
        Field("signup_date", TEXT),
        Field("product_id", BIGINT),
        Field("product_name", TEXT),
        Field("category_id", BIGINT),
        Field("price", TEXT),
        Field("stock", TEXT),
        Field("order_id", BIGINT),
        Field("order_date", TEXT),
        Field("status", TEXT),
        Field("item_id", BIGINT),
        Field("quantity", TEXT),
        Field("unit_price", TEXT),
        Field("omitted_columns", TEXT_LIST),
    ),
    key="request_id",
)

FEEDS = (CUSTOMER_CHANGES, PRODUCT_CHANGES, SALE_REQUESTS, INSERT_REQUESTS)
