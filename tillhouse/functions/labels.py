"""Business classifications for prices, stock, orders and customers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_label,
    sql_text,
)
from tillhouse.model.shop import APPROVED, CANCELLED, DELIVERED, PENDING, SHIPPED


@dataclass(frozen=True)
class Bands:
    """Contiguous numeric buckets defined by n cutoffs and n + 1 labels.

    A value equal to a cutoff belongs to the higher band. Null never compares less than a cutoff,
    so it falls through to the last band.
    """

    cutoffs: tuple[int | Decimal, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not len(self.labels) == len(set(self.labels)) == len(self.cutoffs) + 1:
            raise ValueError("bands need one more distinct label than cut-offs")
        if not self.cutoffs or any(low >= high for low, high in pairwise(self.cutoffs)):
            raise ValueError("bands need at least one cut-off, and cut-offs must rise")

    def __str__(self) -> str:
        return (
            "".join(f"{label}<{cutoff}<" for label, cutoff in self._bounded)
            + self.labels[-1]
        )

    @classmethod
    def parse(cls, text: str) -> Bands:
        """Parse alternating labels and cutoffs, such as `low<100<medium<500<high`."""
        parts = text.split("<")
        return cls(tuple(map(Decimal, parts[1::2])), tuple(parts[::2]))

    def label(self, value: ColumnOrName) -> Column:
        conditions = {
            label: as_column(value) < F.lit(cutoff) for label, cutoff in self._bounded
        }
        return first_matching_label(conditions, otherwise=self.labels[-1])

    def label_sql(self, operand: str) -> str:
        """Return the CASE expression equivalent to `label`, for use in a SQL function body."""
        clauses = (
            f"WHEN {operand} < {cutoff} THEN {sql_text(label)}"
            for label, cutoff in self._bounded
        )
        return f"CASE {' '.join(clauses)} ELSE {sql_text(self.labels[-1])} END"

    @property
    def _bounded(self) -> list[tuple[str, int | Decimal]]:
        return list(zip(self.labels[:-1], self.cutoffs, strict=True))


# Default cutoffs: currency amounts for prices and tickets, units for stock, order counts for tiers.
PRICE_BANDS = Bands(
    (100, 500, 2000), ("basic", "intermediate", "premium", "ultra_premium")
)
FINE_PRICE_BANDS = Bands(
    (50, 200, 1000, 3000),
    ("economy", "basic", "intermediate", "premium", "ultra_premium"),
)
TICKET_BANDS = Bands((100, 500, 2000), ("low", "medium", "high", "premium"))
STOCK_LEVELS = Bands((5, 20), ("critical", "low", "normal"))
CUSTOMER_TIERS = Bands((1, 4), ("new", "regular", "vip"))
HIGH_VALUE_THRESHOLD = Decimal(1000)

# Map order statuses to logistics priorities and revenue classes.
LOGISTICS_PRIORITIES = {SHIPPED: "urgent", APPROVED: "process", PENDING: "wait"}
REVENUE_CLASSES = {DELIVERED: "confirmed", CANCELLED: "lost"}
IN_PROGRESS = "in_progress"


def translate(
    value: ColumnOrName, mapping: Mapping[str, str], otherwise: str
) -> Column:
    """Map `value` to its label, falling back to `otherwise` for null or unmapped values."""
    branches = (
        F.when(as_column(value) == key, label) for key, label in mapping.items()
    )
    return F.coalesce(*branches, F.lit(otherwise))


def logistics_priority(
    status: ColumnOrName, priorities: Mapping[str, str] = LOGISTICS_PRIORITIES
) -> Column:
    return translate(status, priorities, otherwise="closed")


def revenue_class(
    status: ColumnOrName, classes: Mapping[str, str] = REVENUE_CLASSES
) -> Column:
    return translate(status, classes, otherwise=IN_PROGRESS)


def value_segment(
    total: ColumnOrName, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> Column:
    """Classify an order as `high_value` or `normal`. A null total is `normal`."""
    return F.when(as_column(total) >= F.lit(threshold), "high_value").otherwise(
        "normal"
    )


def availability(stock: ColumnOrName) -> Column:
    """Label only zero stock as `out_of_stock`; negative stock is an inventory count error."""
    return F.when(as_column(stock) == 0, "out_of_stock").otherwise("available")
