"""Helpers for building column predicates and SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR. An empty iterable evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Coalesce a null `condition` to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, which detects changes to and from null."""
    return ~as_column(left).eqNullSafe(as_column(right))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for label, condition in conditions.items():
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def sql_name(name: str) -> str:
    """Escape and quote `name` as a SQL identifier."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def sql_text(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
