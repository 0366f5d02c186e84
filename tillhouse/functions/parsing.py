"""Strict parsing of manually entered strings.

Spark's casts are lenient: they trim whitespace and accept values such as `1e3` or `2025-01`.
Strings are therefore validated against a regex for the target type before they are cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.model.table import DATE, INT, MONEY

# Accepted format for each type. Year 0000 is rejected because it is not a valid calendar year.
TYPE_PATTERNS = {
    INT: r"-?[0-9]+",
    MONEY: r"-?[0-9]+(\.[0-9]+)?",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is malformed or out of range.

    Monetary amounts are rounded to cents, half away from zero.
    """
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
