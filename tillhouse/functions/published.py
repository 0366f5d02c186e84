"""Business rules registered as Spark SQL functions.

Reports and SQL callers share one definition of each rule. Catalyst inlines the function body, so a
call has no overhead compared with the equivalent expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import CUSTOMER_TIERS, TICKET_BANDS


@dataclass(frozen=True)
class SqlFunction:
    """The definition of a scalar or table-valued SQL function."""

    name: str
    parameters: str
    returns: str
    body: str

    def publish(self, spark: SparkSession) -> Callable[..., Column]:
        """Register a temporary function and return a callable that applies it to columns."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.parameters}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )
        return partial(F.call_function, self.name)


# Percentages outside 0-100 are treated as invalid and apply no discount. Valid percentages are
# rounded to two decimal places.
DISCOUNTED = SqlFunction(
    "discounted",
    "amount DECIMAL(10,2), pct DECIMAL(38,20)",
    "DECIMAL(10,2)",
    "IF(pct NOT BETWEEN 0 AND 100, amount, "
    "round(amount * (100 - try_cast(pct AS DECIMAL(5,2))) * 0.01, 2))",
)
TICKET_BAND = SqlFunction(
    "ticket_band", "amount DECIMAL(38,2)", "STRING", TICKET_BANDS.label_sql("amount")
)
CUSTOMER_TIER = SqlFunction(
    "customer_tier",
    "order_count BIGINT",
    "STRING",
    CUSTOMER_TIERS.label_sql("order_count"),
)

BUSINESS_RULES = (DISCOUNTED, TICKET_BAND, CUSTOMER_TIER)
