"""Linear trend forecast of category revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period
from tillhouse.functions.measures import is_delivered
from tillhouse.functions.money import line_value, money_sum
from tillhouse.plans.views import Catalogue

MONTHS = 12


def fit_category_trends(
    items: DataFrame, orders: DataFrame, catalogue: Catalogue, year: int
) -> DataFrame:
    """Fit a least-squares trend to each category's monthly revenue and forecast the next month.

    The months of `year` are always 1 to 12, so the fit needs only two exact sums: sum(revenue) and
    sum(revenue * month). Months without sales contribute to neither, so they count as zero revenue.
    """
    delivered_orders = orders.filter(
        is_delivered() & Period.year(year).contains("order_date")
    )
    lines = items.join(
        delivered_orders.withColumn("month", F.month("order_date")), "order_id"
    )
    monthly_revenue = (
        catalogue.describe(lines)
        .groupBy("category_id", "month")
        .agg(money_sum(line_value()).alias("revenue"))
    )
    sum_y = money_sum("revenue")
    sum_xy = money_sum(F.col("revenue") * F.col("month"))
    slope = (sum_xy * 2 - sum_y * (MONTHS + 1)).cast("double") / (
        MONTHS * (MONTHS**2 - 1) / 6
    )
    forecast = (sum_xy * 3 - sum_y * (MONTHS + 2)).cast("double") / (
        MONTHS * (MONTHS - 1) / 2
    )
    return monthly_revenue.groupBy("category_id").agg(
        sum_y.alias("year_revenue"),
        slope.alias("monthly_trend"),
        forecast.alias("forecast_revenue"),
    )
