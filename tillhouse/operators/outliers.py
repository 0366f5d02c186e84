"""Detect amounts more than a given number of standard deviations from their group mean.

Counts, sums and sums of squares are aggregated exactly, in cents, and joined back to the rows. No
group is collected in a single task, and the results do not depend on summation order.

Amounts within a relative tolerance of 1e-9 of the threshold are compared using integer arithmetic,
provided that (distance from the mean in cents) ** 2 * (group size) ** 3 is below 10 ** 38. This
covers two billion rows at a distance of 1,000.00. Beyond that, the comparison falls back to
floating point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.columns import is_true
from tillhouse.functions.money import to_cents
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import pin

INTEGER_DECIMAL = DecimalType(38, 0)
DISPERSION_COLUMNS = ("_count", "_centre", "_rest", "_squares", "_stddev")
# Relative distance from the threshold within which exact arithmetic replaces floating point.
FLOAT_TOLERANCE = 1e-9


def flag_outliers(
    df: DataFrame,
    key: str,
    amount_col: str,
    num_stddevs: int = 2,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Add `group_rows`, `group_mean`, `group_stddev` and `is_outlier` to every row.

    The mean and sample standard deviation ignore null amounts and are rounded to cents. The outlier
    test uses the unrounded values, and an amount exactly at the threshold is not an outlier.

    If given, `groups` must have one row per key. It filters the result to its keys and adds its
    columns without another shuffle of `df`.
    """
    dispersion_df = _compute_dispersion(
        df, key, to_cents(amount_col), F.count("*").alias("group_rows")
    )
    remainder = F.col("_rest")
    rounding = F.when(
        F.abs(remainder) * 2 >= F.col("_count"), F.signum(remainder)
    ).otherwise(0)
    stats_df = dispersion_df.withColumns(
        {
            "group_mean": _cents_to_money(F.col("_centre") + rounding.cast("long")),
            "group_stddev": _cents_to_money(F.floor(F.col("_stddev") + 0.5)),
        }
    )
    if groups is not None:
        stats_df = stats_df.join(groups, key)
    joined_df = lookup(df, stats_df, key)
    return joined_df.withColumn(
        "is_outlier", _is_outlier(to_cents(amount_col), num_stddevs)
    ).drop(*DISPERSION_COLUMNS)


def find_outliers_iteratively(
    df: DataFrame, key: str, amount_col: str, max_passes: int, num_stddevs: int = 2
) -> DataFrame:
    """Repeatedly remove outliers and retest, returning the removed rows with their `pass_no`.

    A group with no outliers in one pass has converged, so each pass reads only the groups that
    changed in the previous pass.
    """
    outliers_df = df.withColumn("pass_no", F.lit(0)).limit(0)
    flagged_df = df.withColumn("_out", F.lit(False))
    count = F.col("_count").cast("double")
    # In a sample of n values, the absolute z-score cannot exceed (n - 1) / sqrt(n).
    has_enough_rows = (count - 1) ** 2 > count * num_stddevs**2

    for pass_no in range(1, max_passes + 1):
        has_changed = F.max("_out") if pass_no > 1 else F.lit(True)
        inlier_cents = F.when(~F.col("_out"), to_cents(amount_col))
        dispersion_df = _compute_dispersion(
            flagged_df, key, inlier_cents, has_changed.alias("_changed")
        )
        active_groups_df = dispersion_df.filter(F.col("_changed") & has_enough_rows)
        flagged_df = pin(
            lookup(flagged_df.filter(~F.col("_out")), active_groups_df, key).select(
                *df.columns,
                _is_outlier(to_cents(amount_col), num_stddevs).alias("_out"),
            )
        )
        new_outliers_df = flagged_df.filter("_out").select(
            *df.columns, F.lit(pass_no).alias("pass_no")
        )
        if new_outliers_df.isEmpty():
            break
        outliers_df = outliers_df.union(new_outliers_df)
    return outliers_df


def _cents_to_money(cents: Column) -> Column:
    return (cents.cast(DecimalType(18, 0)) * F.expr("0.01")).cast(DecimalType(18, 2))


def _compute_dispersion(
    df: DataFrame, key: str, value: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute the mean and sample standard deviation per key.

    The mean is `_centre + _rest / _count`, and `_squares` is the sum of squared deviations from
    `_centre`. Centring on integer cents before converting to floating point avoids catastrophic
    cancellation when the amounts are large and close together.
    """
    sums_df = df.groupBy(key).agg(
        F.count(value).alias("_count"),
        F.sum(value.cast(INTEGER_DECIMAL)).alias("_sum"),
        F.sum(value.cast(INTEGER_DECIMAL) * value).alias("_raw_squares"),
        *extra_aggs,
    )
    count = F.col("_count")
    total = F.col("_sum")
    centre = F.col("_centre")
    remainder = F.col("_rest")
    sum_squared_deviations = F.col("_squares").cast(
        "double"
    ) - remainder * F.try_divide(remainder, count)
    return (
        sums_df.withColumn(
            "_centre", F.call_function("div", total, F.nullif(count, F.lit(0)))
        )
        .withColumn(
            "_rest", (total - centre.cast(INTEGER_DECIMAL) * count).cast("long")
        )
        .withColumn("_squares", F.col("_raw_squares") - (total + remainder) * centre)
        .withColumn("_stddev", F.sqrt(F.try_divide(sum_squared_deviations, count - 1)))
        .drop("_sum", "_raw_squares")
    )


def _is_outlier(value: Column, num_stddevs: int) -> Column:
    count, remainder = F.col("_count"), F.col("_rest")
    offset = value - F.col("_centre")
    threshold = F.col("_stddev") * num_stddevs
    excess = F.abs(offset - F.try_divide(remainder, count)) - threshold

    # The same comparison, squared and cross-multiplied to use integer arithmetic. The result is
    # null if a product overflows 38 digits.
    scaled_deviation = offset.cast(INTEGER_DECIMAL) * count - remainder
    scaled_variance = (
        F.try_multiply(F.col("_squares"), count)
        - remainder.cast(INTEGER_DECIMAL) * remainder
    )
    exact_result = F.try_multiply(
        F.try_multiply(scaled_deviation, scaled_deviation), count - 1
    ) > F.try_multiply(scaled_variance, count * num_stddevs**2)
    is_near_threshold = F.abs(excess) <= threshold * FLOAT_TOLERANCE
    return is_true(
        (threshold > 0)
        & F.coalesce(F.when(is_near_threshold, exact_result), excess > 0)
    )
