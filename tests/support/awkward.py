"""Generate a small shop dataset of edge-case values.

All names, addresses and malformed strings are synthetic. Values are sampled from short lists so
that ties, duplicates and chains of ID conflicts are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tillhouse.model.feeds import (
    CUSTOMER_CHANGES,
    INSERT_REQUESTS,
    PRODUCT_CHANGES,
    SALE_REQUESTS,
)
from tillhouse.model.shop import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STATUSES,
)
from tillhouse.model.table import Table
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES

MAX_ID = 2**63 - 1
MAX_INT = 2**31 - 1

NAMES = ["Ada", "ada", "Ada ", "", "José", "José", 'a, "b"', "\U0001f600" * 100]
CITIES = ["Lago", "lago", "Lago ", "", None, "c" * 50]
STATES = ["SP", "SP", "MG", "RJ", "sp", "ZZ", "", None]
CATEGORY_NAMES = ["Tools", "Tools", "tools", "Tools ", "", "Toys"]
EMAILS = [
    "a@mail.example",
    "A@mail.example",
    "b@mail.example ",
    "b@mailXexample",
    "",
    None,
]
EDGE_CASE_STATUSES = ["Delivered", "delivered ", "", "a/b=c", "other", "s" * 21]
PRICES = [
    Decimal(text)
    for text in "0.01 0.05 0.10 10.00 10.00 33.33 99.99 100.00 100.01 200.00 200.01 499.99 500.00 "
    "1000.00 1999.99 2000.00".split()
]
EDGE_CASE_PRICES = [
    Decimal(text) for text in "0.00 -0.10 -0.50 -10.00 99999999.99 -99999999.99".split()
]
DATES = [
    date.fromisoformat(text)
    for text in "2023-12-31 2024-01-01 2024-01-05 2024-01-10 2024-01-31 2024-02-01 2024-02-29 "
    "2024-03-01 2024-03-31 2024-04-01 2024-06-30 2024-07-01 2024-09-30 2024-10-01 2024-12-15 "
    "2024-12-16 2024-12-31 2025-01-01 2025-02-20".split()
]
SIGNUP_DATES = [
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
]
DATE_KEYS = [
    20231231,
    20240101,
    20240131,
    20240132,
    20240230,
    20240401,
    20240455,
    20240930,
    0,
]

EDGE_CASE_INT_STRINGS = (
    "|-|+1|1.0|1e1|two|0|-0|-3|007|2147483647|2147483648|-2147483648| 1|1\n|٣"
)
EDGE_CASE_MONEY_STRINGS = (
    "|.5|5.|1,50|1e3|+2|NaN|0|-1|0.004|0.005|0.0049999|-0.005|99999999.994|99999999.995|100000000"
    f"| 1.00|1.00\n|{'0' * 60}1.25|1.{'4' * 70}|{'9' * 5000}"
)
EDGE_CASE_DATE_STRINGS = "|2025-01|2025-1-5|2025-02-29|2024-13-01|0000-01-01|14/01/2025|2025-01-05 |2025-01-05\n"
OMITTED_FIELD_LISTS = [
    None,
    [],
    ["stock"],
    ["status"],
    ["Stock"],
    ["status", None],
    ["price", "stock"],
]


class EdgeCaseShopGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.categories = list(range(1, 8))
        self.customers = [-4, 0, MAX_ID, *range(1, 58)]
        self.products = [-1, 0, MAX_ID, *range(1, 38)]
        self.orders = [-7, 0, MAX_ID, *range(1, 398)]

    def tables(self) -> dict[Table, list]:
        return {
            CATEGORIES: [
                (key, self.mostly(CATEGORY_NAMES, ["n" * 51]))
                for key in self.categories
            ],
            CUSTOMERS: [self.customer(key) for key in self.customers],
            PRODUCTS: [self.product(key) for key in self.products],
            ORDERS: self.shuffled([self.order(key) for key in self.orders]),
            ORDER_ITEMS: self.shuffled([self.item(key * 7) for key in range(-2, 900)]),
            DIM_CUSTOMER: [
                (n * 2, *self.customer_image(), *self.validity()) for n in range(90)
            ],
            DIM_PRODUCT: [
                (n * 2, *self.product_image(), *self.validity()) for n in range(70)
            ],
            FACT_SALES: [self.fact(key * 3) for key in range(1200)],
            CUSTOMER_CHANGES: self.feed(lambda: self.nulled(self.customer_image()), 90),
            PRODUCT_CHANGES: self.feed(lambda: self.nulled(self.product_image()), 90),
            SALE_REQUESTS: self.feed(self.sale, 300),
            INSERT_REQUESTS: self.insert_requests(),
        }

    def mostly(self, common_values, edge_cases=(), edge_case_rate=0.12):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else common_values
        )

    def shuffled(self, rows: list) -> list:
        return self.random.sample(rows, len(rows))

    def nulled(self, values: tuple, null_rate: float = 0.03) -> tuple:
        return tuple(
            None if self.random.random() < null_rate else value for value in values
        )

    def customer_id(self) -> int:
        return self.mostly([self.mostly(self.customers[:40], [900, 901])], [1], 0.3)

    def product_id(self) -> int:
        return self.mostly([self.mostly(self.products[:30], [900])], [1], 0.3)

    def order_id(self) -> int:
        return self.mostly([self.mostly(self.orders, [900], 0.02)], [5], 0.1)

    def price(self) -> Decimal:
        return self.mostly(PRICES, EDGE_CASE_PRICES)

    def quantity(self) -> int:
        return self.mostly([1, 1, 2, 3], [0, -1, MAX_INT])

    def customer(self, key: int) -> tuple:
        email = self.mostly([f"c{key}@mail.example"], EMAILS, 0.4)
        name = self.mostly(NAMES, ["n" * 101], 0.05)
        state = self.mostly(STATES, ["SP "], 0.05)
        return key, name, email, self.mostly(CITIES), state, self.mostly(SIGNUP_DATES)

    def product(self, key: int) -> tuple:
        stock = self.mostly([-1, 0, 4, 5, 19, 20, 49, 50, MAX_INT])
        return (
            key,
            self.mostly(NAMES),
            self.mostly(self.categories[1:], [99]),
            self.price(),
            stock,
        )

    def order(self, key: int) -> tuple:
        status = self.mostly([*STATUSES, *["delivered"] * 5], EDGE_CASE_STATUSES)
        total = self.mostly([self.price()], [None])
        return key, self.customer_id(), self.mostly(DATES), status, total

    def item(self, key: int) -> tuple:
        return key, self.order_id(), self.product_id(), self.quantity(), self.price()

    def customer_image(self) -> tuple:
        name = self.mostly(NAMES[:2], [*NAMES, None], 0.4)
        city = self.mostly(CITIES[:1], CITIES, 0.5)
        state = self.mostly(["SP"], STATES, 0.4)
        return self.customer_id(), name, city, state

    def product_image(self) -> tuple:
        price = self.mostly([*PRICES[:2], None], EDGE_CASE_PRICES)
        return (
            self.product_id(),
            self.mostly(NAMES),
            self.mostly([*CATEGORY_NAMES, None]),
            price,
        )

    def validity(self) -> tuple:
        valid_to = self.mostly([None], [*DATES, date.max], 0.6)
        return (
            self.mostly(DATES[:10]),
            valid_to,
            self.mostly([valid_to is None], [True, False], 0.4),
        )

    def fact(self, key: int) -> tuple:
        surrogate_keys = self.random.randrange(95) * 2, self.random.randrange(75) * 2
        measures = self.nulled((self.order_id(), self.quantity(), self.price()), 0.1)
        return key, *surrogate_keys, self.mostly(DATE_KEYS), *measures

    def sale(self) -> tuple:
        order_id = self.mostly(
            range(390, 500), [MAX_ID // 10, MAX_ID // 10 + 1, -9], 0.05
        )
        values = (
            order_id,
            self.customer_id(),
            self.product_id(),
            self.quantity(),
            self.price(),
        )
        return self.nulled(values)

    def feed(self, generate_values, count: int) -> list[tuple]:
        midnight = datetime(2024, 10, 1)
        timestamps = [
            midnight + timedelta(days=day, microseconds=offset)
            for day in range(6)
            for offset in (-1, 0, 1)
        ]
        rows = [
            (key, *generate_values(), self.mostly(timestamps)) for key in range(count)
        ]
        return self.shuffled(rows + self.random.sample(rows, count // 5))

    def insert_requests(self) -> list[dict]:
        batches = [
            *([self.customer_request()] for _ in range(300)),
            *([self.product_request()] for _ in range(300)),
            *(self.order_batch() for _ in range(300)),
            [{"target_table": "Shop_Orders", "order_id": 1}],
        ]
        rows = [
            {
                **row,
                "batch_id": batch_id,
                "omitted_columns": self.mostly(OMITTED_FIELD_LISTS),
            }
            for batch_id, batch in enumerate(self.shuffled(batches))
            for row in batch
        ]
        requests = [
            {**row, "request_id": n} for n, row in enumerate(self.shuffled(rows))
        ]
        return self.shuffled(requests)

    def request(self, table: Table, null_rate: float, **values) -> dict:
        values_with_nulls = self.nulled(tuple(values.values()), null_rate)
        return {"target_table": table.name, **dict(zip(values, values_with_nulls))}

    def date_text(self, edge_case_rate: float) -> str:
        valid_dates = [
            "2025-01-14",
            "2024-02-29",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31",
        ]
        return self.mostly(
            valid_dates, EDGE_CASE_DATE_STRINGS.split("|"), edge_case_rate
        )

    def customer_request(self) -> dict:
        return self.request(
            CUSTOMERS,
            0.03,
            customer_id=self.mostly(range(50, 170)),
            customer_name=self.mostly(NAMES, ["n" * 101], 0.03),
            email=self.mostly(
                [f"c{key}@mail.example" for key in range(50, 170)], EMAILS
            ),
            city=self.mostly(CITIES, ["c" * 51], 0.03),
            state_code=self.mostly(STATES, ["SPX"], 0.03),
            signup_date=self.date_text(0.1),
        )

    def product_request(self) -> dict:
        return self.request(
            PRODUCTS,
            0.03,
            product_id=self.mostly(range(25, 200)),
            product_name=self.mostly(NAMES, ["n" * 101], 0.03),
            category_id=self.mostly(self.categories, [99], 0.05),
            price=self.mostly(
                ["7", "12.5", "12.345"], EDGE_CASE_MONEY_STRINGS.split("|"), 0.5
            ),
            stock=self.mostly(
                ["5", "5", "40", None], EDGE_CASE_INT_STRINGS.split("|"), 0.25
            ),
        )

    def order_batch(self) -> list[dict]:
        rows = []
        for _ in range(self.mostly([1, 1, 2])):
            order_id = self.mostly(range(390, 600))
            order = self.request(
                ORDERS,
                0.01,
                order_id=order_id,
                customer_id=self.mostly(self.customers, [900], 0.02),
                order_date=self.date_text(0.02),
                status=self.mostly([*STATUSES, None], EDGE_CASE_STATUSES, 0.02),
            )
            rows += [order] * self.mostly([1], [0, 2], 0.04)
            rows += [
                self.line_request(order_id) for _ in range(self.mostly([0, 1, 1, 2]))
            ]
        return rows + [{"target_table": "notes"}] * self.mostly([0], [1])

    def line_request(self, order_id: int) -> dict:
        return self.request(
            ORDER_ITEMS,
            0.01,
            item_id=self.mostly(range(6250, 6600)),
            order_id=self.mostly([order_id], [1, 700], 0.02),
            product_id=self.mostly(self.products, [900], 0.02),
            quantity=self.mostly(["1", "2"], EDGE_CASE_INT_STRINGS.split("|"), 0.04),
            unit_price=self.mostly(
                ["9.90", "0", "-2.505", "60000000"],
                EDGE_CASE_MONEY_STRINGS.split("|"),
                0.04,
            ),
        )
