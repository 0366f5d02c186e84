"""Synthetic shop and warehouse data, small enough to compute every expected result by hand.

Includes duplicate names, a customer without orders, an order with an unknown customer, an order
without line items, an order with a null total, an orphaned line item, a sale in 2025, and fact rows
that are incomplete, duplicated or tied to a cancelled order.
"""

from datetime import date, datetime

from tillhouse.model.feeds import CUSTOMER_CHANGES, INSERT_REQUESTS, PRODUCT_CHANGES
from tillhouse.model.shop import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES

OPENING_DATE = date(2023, 1, 1)
JAN_5, JAN_10, JAN_31 = (date(2024, 1, day) for day in (5, 10, 31))
FEB_1 = date(2024, 2, 1)
MAR_31 = date(2024, 3, 31)
APR_1 = date(2024, 4, 1)
NOON = datetime(2025, 1, 2, 12)

_AWL_PRODUCT = {"product_id": 7, "product_name": "Awl", "category_id": 1, "price": "5"}
_ORDER_ITEM = {"item_id": 100, "order_id": 1, "product_id": 1, "unit_price": "1"}
_REQUESTS = [
    (
        CUSTOMERS,
        {"customer_id": 1, "customer_name": "Eve", "signup_date": "2025-01-01"},
    ),
    (PRODUCTS, {**_AWL_PRODUCT, "omitted_columns": ["stock"]}),
    (PRODUCTS, {**_AWL_PRODUCT, "product_name": ""}),
    (ORDERS, {"customer_id": 1, "order_date": "2025-01-01", "status": "pending"}),
    (ORDER_ITEMS, {**_ORDER_ITEM, "quantity": "1001"}),
    (CUSTOMERS, {"customer_id": 8, "customer_name": "", "signup_date": "2025-01-01"}),
]

TABLES = {
    CATEGORIES: [(1, "Tools"), (2, "Toys"), (3, "Tools")],
    CUSTOMERS: [
        (1, "Ada", "ada@mail.example", "Lago", "SP", OPENING_DATE),
        (2, "Bo", None, "Serra", "MG", date(2023, 12, 31)),
        (3, "Ada", None, None, "sp", date(2023, 6, 1)),
        (4, "Cy", "ada@mail.example ", "Lago", "SP", date(2024, 1, 1)),
    ],
    PRODUCTS: [
        (1, "Saw", 1, 100, 5),
        (2, "Axe", 1, 500, 0),
        (3, "Kite", 2, 50, -1),
        (4, "Saw", 3, 150, 20),
        (5, "Lost", 9, 200, 50),
        (6, "Nail", 1, 200, 4),
    ],
    ORDERS: [
        (1, 1, JAN_5, "delivered", 300),
        (2, 2, JAN_5, "delivered", None),
        (3, 1, MAR_31, "pending", 250),
        (4, 1, APR_1, "delivered", 1000),
        (5, 9, JAN_31, "delivered", 20),
        (6, 4, JAN_10, "cancelled", 50),
        (7, 1, APR_1, "shipped", -50),
        (8, 2, date(2025, 1, 2), "delivered", 100),
    ],
    ORDER_ITEMS: [
        (10, 1, 1, 1, 100),
        (20, 1, 1, 1, 100),
        (30, 1, 3, 2, 50),
        (40, 2, 2, 1, 400),
        (50, 3, 3, 5, 40),
        (60, 4, 6, 2, 200),
        (70, 4, 5, 1, 200),
        (80, 5, 3, 1, 20),
        (90, 6, 1, 1, 50),
        (95, 8, 3, 2, 50),
        (99, 77, 1, 0, 9),
    ],
    DIM_CUSTOMER: [
        (1, 1, "Ada", "Porto", "RJ", OPENING_DATE, MAR_31, False),
        (2, 1, "Ada", "Lago", "SP", APR_1, None, True),
        (3, 2, "Bo", "Serra", "MG", FEB_1, date(2024, 12, 31), False),
    ],
    DIM_PRODUCT: [
        (1, 1, "Saw", "Tools", 90, OPENING_DATE, JAN_31, False),
        (2, 1, "Saw", "Tools", 100, FEB_1, None, True),
        (3, 3, "Kite", None, 50, OPENING_DATE, None, True),
        (4, 6, "Nail", "Tools", 200, OPENING_DATE, None, True),
    ],
    FACT_SALES: [
        (1, 1, 1, 20240105, 1, 1, 100),
        (2, 1, 1, 20240105, 1, 1, 100),
        (3, 1, 3, 20240105, 1, None, 100),
        (5, 2, 4, 20240401, 4, 2, 400),
        (7, 2, 4, 20240401, 4, 2, 400),
        (9, 1, 1, 20240110, 6, 1, 50),
    ],
    CUSTOMER_CHANGES: [
        (2, 1, "Ada", "Mar", "zz", NOON),
        (1, 1, "Ada", "Rio", "RJ", NOON),
        (2, 1, "Ada", "Mar", "zz", NOON),
        (3, None, "Nobody", None, None, NOON),
        (4, 5, "Di", None, None, NOON),
    ],
    PRODUCT_CHANGES: [
        (1, 1, "Saw", "Tools", 120, NOON),
        (2, 3, "Kite", "Toys", 50, NOON),
        (3, 6, "Nail", "Tools", None, NOON),
    ],
    INSERT_REQUESTS: [
        {
            "request_id": request_id,
            "batch_id": request_id,
            "target_table": table.name,
            **values,
        }
        for request_id, (table, values) in enumerate(_REQUESTS, 1)
    ],
}
