"""The calendar dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period, date_key, date_literal
from tillhouse.model.warehouse import DIM_DATE
from tillhouse.operators.joins import union_by_name
from tillhouse.sources.database import Transaction


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build a calendar with one row per day of `period`."""
    offsets = spark.range(period.days, numPartitions=1)
    day = F.date_add(date_literal(period.start), F.col("id").cast("int"))
    return offsets.select(date_key(day).alias("date_key"), *_date_attributes(day))


def with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join the calendar attributes on `date_key`, preserving all input rows.

    Attributes for dates missing from `calendar` are derived from the key. Invalid keys get nulls.
    """
    # Safe to broadcast: the calendar has one row per day regardless of sales volume.
    date_lookup = F.broadcast(
        calendar.select("date_key", F.struct(*DIM_DATE.columns[1:]).alias("_day"))
    )
    key = F.col("date_key")
    parts = (key / 10_000, key % 10_000 / 100, key % 100)
    day = F.format_string(
        "%04d-%02d-%02d", *(part.cast("int") for part in parts)
    ).try_cast("date")
    attributes = F.coalesce("_day", F.struct(*_date_attributes(day)))
    joined = df.join(date_lookup, "date_key", "left").withColumn("_day", attributes)
    return joined.select(*df.columns, "_day.*")


def extend_calendar(change: Transaction, *periods: Period) -> DataFrame:
    """Append the dates in `periods` missing from the calendar. Periods must not overlap."""
    days = union_by_name(build_calendar(change.spark, period) for period in periods)
    return change.append(
        DIM_DATE, days.join(change.read(DIM_DATE), "date_key", "left_anti")
    )


def get_order_date_range(orders: DataFrame) -> Period | None:
    """Return the period from the earliest to the latest order date, or None without orders."""
    min_date, max_date = orders.agg(F.min("order_date"), F.max("order_date")).first()
    return Period(min_date, max_date) if min_date else None


def _date_attributes(day: Column) -> tuple[Column, ...]:
    """Return the calendar attributes of `day`. Month and weekday names are always in English."""
    return (
        day.alias("calendar_date"),
        F.year(day).alias("year_no"),
        F.month(day).alias("month_no"),
        F.dayofmonth(day).alias("day_no"),
        F.quarter(day).alias("quarter_no"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "EEEE").alias("weekday_name"),
    )
