"""Sales warehouse schema: two staging tables, three dimensions and one fact table."""

from __future__ import annotations

from dataclasses import dataclass

from tillhouse.model.table import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    LINE_VALUE,
    MONEY,
    TEXT,
    TIMESTAMP,
    Field,
    Partitioning,
    Table,
)

# `valid_to` is inclusive, and null for an open-ended version. Only `is_active` determines whether
# a version is current.
VALIDITY_FIELDS = (
    Field("valid_from", DATE, required=True),
    Field("valid_to", DATE),
    Field("is_active", BOOLEAN, required=True, default=True),
)

STG_SALES = Table(
    "stg_sales",
    (
        Field("item_id", BIGINT),
        Field("order_id", BIGINT),
        Field("customer_id", BIGINT),
        Field("customer_name", TEXT, length=100),
        Field("city", TEXT, length=50),
        Field("state_code", TEXT, length=2),
        Field("product_id", BIGINT),
        Field("product_name", TEXT, length=100),
        Field("category_name", TEXT, length=50),
        Field("list_price", MONEY),
        Field("order_date", DATE),
        Field("quantity", INT),
        Field("amount", LINE_VALUE),
        Field("loaded_at", TIMESTAMP, required=True),
    ),
)

STG_ORDERS = Table(
    "stg_orders",
    (
        Field("order_id", BIGINT, required=True),
        Field("customer_id", BIGINT),
        Field("customer_name", TEXT, length=100),
        Field("order_date", DATE),
        Field("status", TEXT, length=20),
        Field("total", MONEY),
        Field("backfilled", BOOLEAN, required=True, default=False),
        Field("loaded_at", TIMESTAMP, required=True),
    ),
    key="order_id",
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", BIGINT, required=True),
        Field("customer_id", BIGINT, required=True),
        Field("customer_name", TEXT, length=100),
        Field("city", TEXT, length=50),
        Field("state_code", TEXT, length=2),
        *VALIDITY_FIELDS,
    ),
    key="customer_key",
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_key", BIGINT, required=True),
        Field("product_id", BIGINT, required=True),
        Field("product_name", TEXT, length=100),
        Field("category_name", TEXT, length=50),
        Field("price", MONEY),
        *VALIDITY_FIELDS,
    ),
    key="product_key",
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", INT, required=True),
        Field("calendar_date", DATE, required=True),
        Field("year_no", INT),
        Field("month_no", INT),
        Field("day_no", INT),
        Field("quarter_no", INT),
        Field("month_name", TEXT, length=20),
        Field("weekday_name", TEXT, length=20),
    ),
    key="date_key",
)

FACT_SALES = Table(
    "fact_sales",
    (
        Field("sale_key", BIGINT, required=True),
        Field("customer_key", BIGINT, required=True),
        Field("product_key", BIGINT, required=True),
        Field("date_key", INT, required=True),
        Field("order_id", BIGINT),
        Field("quantity", INT),
        Field("amount", MONEY),
    ),
    key="sale_key",
    partitioning=Partitioning(
        "month_key", INT, "date_key", lambda date_key: (date_key / 100).cast(INT)
    ),
    sort_by=("date_key", "sale_key"),
)

# The fact table plus the source line item id, set for streamed or retried facts and otherwise null.
FACT_SALES_WITH_ITEM_ID = FACT_SALES.extended(Field("item_id", BIGINT))

# The tables that store the warehouse's history; staging and the date dimension can be rebuilt.
PERSISTENT_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES)


@dataclass(frozen=True)
class Dimension:
    """A slowly changing dimension (SCD Type 2) with one surrogate key per member version."""

    name: str
    table: Table
    member_id: str
    attributes: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.table.key


CUSTOMER_DIMENSION = Dimension(
    "customer", DIM_CUSTOMER, "customer_id", ("customer_name", "city", "state_code")
)
PRODUCT_DIMENSION = Dimension(
    "product", DIM_PRODUCT, "product_id", ("product_name", "category_name", "price")
)
DIMENSIONS = (CUSTOMER_DIMENSION, PRODUCT_DIMENSION)
