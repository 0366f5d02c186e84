"""Exact arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.model.table import LINE_VALUE, MONEY, MONEY_SUM

# Use a high precision because credits can push a percentage far outside the 0-100 range.
PERCENT = DecimalType(24, 1)


def line_value(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "unit_price"
) -> Column:
    """Multiply quantity by price, using a type wide enough to avoid overflow."""
    return (as_column(quantity) * as_column(price)).cast(LINE_VALUE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a stored amount to integer cents, which are exact and faster to sum than decimals."""
    return (as_column(amount) * 100).cast("long")


def as_money(amount: ColumnOrName) -> Column:
    """Cast `amount` to the `MONEY` storage type, returning null on overflow."""
    return as_column(amount).try_cast(MONEY)


def overflows_money(amount: ColumnOrName) -> Column:
    """Check whether `amount` overflows the `MONEY` type. Returns false for null."""
    return as_column(amount).isNotNull() & as_money(amount).isNull()


def money_sum(amount: ColumnOrName) -> Column:
    """Compute the exact sum of `amount`, or null if there are no non-null values."""
    return F.sum(as_column(amount).cast(MONEY_SUM))


def coalesce_zero(total: ColumnOrName) -> Column:
    return F.coalesce(as_column(total), F.lit(0).cast(MONEY_SUM))


def money_mean(amount: ColumnOrName) -> Column:
    """Compute the mean as a double, since Spark's decimal average keeps only six decimal places."""
    return F.try_divide(money_sum(amount).cast("double"), F.count(amount))


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide decimals and round once, half away from zero. Returns null if `divisor` is zero.

    Decimal division already rounds, so rounding its result would double-round quotients just below
    a midpoint. A floating-point fast path handles unambiguous cases, and the rest fall back to the
    exact remainder.
    """
    divisor = F.when(divisor != 0, divisor)
    estimate = dividend.cast("double") * 10**scale / divisor.cast("double")
    use_estimate = (F.abs(estimate) < 1e9) & (
        F.abs(estimate - F.rint(estimate)) < 0.4999
    )

    scaled = dividend * 10**scale
    remainder = scaled % divisor
    adjustment = F.when(
        F.abs(remainder) * 2 >= F.abs(divisor), F.signum(estimate)
    ).otherwise(0)
    exact = ((scaled - remainder) / divisor).cast(DecimalType(32, 0)) + adjustment.cast(
        "int"
    )

    rounded = F.when(use_estimate, F.rint(estimate).cast("long")).otherwise(exact)
    return rounded * F.lit(Decimal(1).scaleb(-scale))


def percent_of(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `value` as a percentage of `total` to one decimal place. Null if `total` is zero."""
    return rounded_quotient(as_column(value) * 100, as_column(total), 1).cast(PERCENT)
