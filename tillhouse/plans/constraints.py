"""Integrity constraints for the shop and warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from tillhouse.functions.columns import sql_text
from tillhouse.model.shop import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    STATE_CODES,
    STATUSES,
)
from tillhouse.model.table import TEXT, Field, Table
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES
from tillhouse.operators.rules import (
    Check,
    ForeignKey,
    MaxLength,
    NotNull,
    PrimaryKey,
    RuleSet,
    Unique,
)
from tillhouse.sources.database import Snapshot

# Domain constraints by column name. Each applies to any table with that column.
DOMAINS = {
    "price": "price > 0",
    "quantity": "quantity > 0",
    "stock": "stock >= 0",
    "total": "total >= 0",
    "status": f"status IN ({', '.join(map(sql_text, STATUSES))})",
    "state_code": f"state_code IN ({', '.join(map(sql_text, STATE_CODES))})",
}

SHOP_FOREIGN_KEYS = (
    ForeignKey(PRODUCTS, "category_id", CATEGORIES),
    ForeignKey(ORDERS, "customer_id", CUSTOMERS),
    ForeignKey(ORDER_ITEMS, "order_id", ORDERS),
    ForeignKey(ORDER_ITEMS, "product_id", PRODUCTS),
)

WAREHOUSE_FOREIGN_KEYS = (
    ForeignKey(FACT_SALES, "customer_key", DIM_CUSTOMER),
    ForeignKey(FACT_SALES, "product_key", DIM_PRODUCT),
    ForeignKey(FACT_SALES, "date_key", DIM_DATE),
)


def build_domain_checks(tables: Iterable[Table]) -> list[Check]:
    """Build a check constraint for each column of `tables` listed in `DOMAINS`."""
    return [
        Check(table, column, DOMAINS[column])
        for table in tables
        for column in table.columns
        if column in DOMAINS
    ]


_SHOP_FIELDS = [(table, field) for table in SHOP_TABLES for field in table.fields]

DECLARED_RULES = RuleSet(
    [
        *(PrimaryKey(table, table.key) for table in SHOP_TABLES),
        *(
            NotNull(table, field.name)
            for table, field in _SHOP_FIELDS
            if field.required and field.name != table.key
        ),
        Unique(CUSTOMERS, "email"),
        *SHOP_FOREIGN_KEYS,
        *build_domain_checks(SHOP_TABLES),
    ]
)

# Rules that reject rows at load time. The four dropped rules are audit-only: for example, customers
# with duplicate email addresses and refund orders must still be loaded.
ENFORCED_RULES = RuleSet(
    [
        *DECLARED_RULES,
        *(
            MaxLength(table, field.name)
            for table, field in _SHOP_FIELDS
            if field.length
        ),
    ]
).drop(
    "shop_customers.email.unique",
    "shop_customers.state_code.check",
    "shop_products.stock.check",
    "shop_orders.total.check",
)

# Stores the user-defined rules registered for a shop.
CUSTOM_RULES = Table(
    "custom_rules",
    tuple(
        Field(name, TEXT, required=True)
        for name in ("rule_name", "table_name", "condition")
    ),
    key="rule_name",
)


class CustomRule(NamedTuple):
    """A user-defined rule whose SQL `condition` must not be false for any row of a shop table."""

    name: str
    table_name: str
    condition: str

    def __str__(self) -> str:
        return ":".join(self)

    @classmethod
    def parse(cls, text: str) -> CustomRule:
        """Parse a rule in `name:table:condition` format."""
        return cls(*text.split(":", 2))

    def as_check(self) -> Check:
        """Convert to a `Check` on the condition's first column, defaulting to the table key."""
        table = next(
            (table for table in SHOP_TABLES if table.name == self.table_name), None
        )
        if table is None:
            raise ValueError(f"the rule {self.name} names no shop table")
        referenced_columns = (
            token
            for token in re.findall(r"\w+", self.condition)
            if token in table.columns
        )
        return Check(
            table, next(referenced_columns, table.key), self.condition, label=self.name
        )


def load_active_rules(shop: Snapshot) -> list[CustomRule]:
    rule_rows = shop.read(CUSTOM_RULES).collect() if shop.exists(CUSTOM_RULES) else []
    return sorted(CustomRule(*row) for row in rule_rows)


def with_custom_rules(rules: RuleSet, custom_rules: Iterable[CustomRule]) -> RuleSet:
    """Return `rules` extended with the deduplicated `custom_rules`.

    Raises `ValueError` if different rules share a name.
    """
    return RuleSet([*rules, *(rule.as_check() for rule in dict.fromkeys(custom_rules))])
