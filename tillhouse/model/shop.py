"""Schemas for the shop's five operational tables."""

from tillhouse.model.table import BIGINT, DATE, INT, MONEY, TEXT, Field, Table

# Order statuses, in lifecycle order.
PENDING = "pending"
APPROVED = "approved"
SHIPPED = "shipped"
DELIVERED = "delivered"
CANCELLED = "cancelled"
STATUSES = (PENDING, APPROVED, SHIPPED, DELIVERED, CANCELLED)
CLOSED_STATUSES = (DELIVERED, CANCELLED)

# Postal abbreviations for Brazil's 26 states and its federal district.
STATE_CODES = tuple(
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()
)

# The columns that change together when a customer moves.
ADDRESS = ("city", "state_code")

CATEGORIES = Table(
    "shop_categories",
    (
        Field("category_id", BIGINT, required=True),
        Field("category_name", TEXT, required=True, length=50),
    ),
    key="category_id",
)

CUSTOMERS = Table(
    "shop_customers",
    (
        Field("customer_id", BIGINT, required=True),
        Field("customer_name", TEXT, required=True, length=100),
        Field("email", TEXT, length=100),
        Field("city", TEXT, length=50),
        Field("state_code", TEXT, length=2),
        Field("signup_date", DATE, required=True),
    ),
    key="customer_id",
)

PRODUCTS = Table(
    "shop_products",
    (
        Field("product_id", BIGINT, required=True),
        Field("product_name", TEXT, required=True, length=100),
        Field("category_id", BIGINT, required=True),
        Field("price", MONEY, required=True),
        Field("stock", INT, required=True, default=0),
    ),
    key="product_id",
)

ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", BIGINT, required=True),
        Field("customer_id", BIGINT, required=True),
        Field("order_date", DATE, required=True),
        Field("status", TEXT, required=True, length=20, default=PENDING),
        Field("total", MONEY),
    ),
    key="order_id",
)

ORDER_ITEMS = Table(
    "shop_order_items",
    (
        Field("item_id", BIGINT, required=True),
        Field("order_id", BIGINT, required=True),
        Field("product_id", BIGINT, required=True),
        Field("quantity", INT, required=True),
        Field("unit_price", MONEY, required=True),
    ),
    key="item_id",
)

# In foreign key order: parent tables come before the tables that reference them.
SHOP_TABLES = (CATEGORIES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
# The tables that are updated together for a sale.
ORDER_TABLES = (ORDERS, ORDER_ITEMS)
