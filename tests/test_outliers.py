from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.one_by_one import find_outlier_amounts
from tests.support.tables import create_df, collect_sorted_rows
from tillhouse.operators.outliers import flag_outliers, find_outliers_iteratively


def create_buyer_amounts_df(spark, amounts):
    return create_df(
        spark, "buyer int, amount decimal(10,2)", [(1, amount) for amount in amounts]
    )


@pytest.mark.parametrize("centre", ["0.00", "10.10", "-33.33", "99999990.01"])
@pytest.mark.parametrize(("lowest", "flagged"), [("0.70", 0), ("0.71", 1)])
def test_exactly_two_standard_deviations_is_not_an_outlier(
    spark, centre, lowest, flagged
):
    centre = Decimal(centre)
    amounts = [centre] * 7 + [centre - Decimal(lowest), centre + Decimal("0.70")]
    outliers_df = flag_outliers(
        create_buyer_amounts_df(spark, amounts), "buyer", "amount"
    ).filter("is_outlier")
    assert {
        amount for (amount,) in collect_sorted_rows(outliers_df, "amount")
    } == find_outlier_amounts(amounts)
    assert len(find_outlier_amounts(amounts)) == flagged


@pytest.mark.parametrize(
    ("amounts", "mean", "stddev"),
    [
        ([None, None], None, None),
        ([None, "5.00"], "5.00", None),
        (["5.00", "5.00"], "5.00", "0.00"),
        (["-0.01", "-0.02"], "-0.02", "0.01"),
        (["99999999.99", "-99999999.99"], "0.00", "141421356.22"),
    ],
)
def test_statistics_skip_nulls_and_round_away_from_zero(spark, amounts, mean, stddev):
    *amounts, mean, stddev = (
        text and Decimal(text) for text in (*amounts, mean, stddev)
    )
    flagged_df = flag_outliers(
        create_buyer_amounts_df(spark, amounts), "buyer", "amount"
    )
    stats = collect_sorted_rows(
        flagged_df, "group_rows", "group_mean", "group_stddev", "is_outlier"
    )
    assert stats == [(2, mean, stddev, False)] * 2


def test_large_group_of_large_amounts_near_threshold_does_not_overflow(spark):
    # With 1/8 of the rows at each extreme, their |z-score| is exactly 2; one more zero makes them outliers.
    rows_per_extreme = 250_000
    max_amount = F.lit(Decimal("99999999.99"))
    amount = F.when(F.col("id") < rows_per_extreme, max_amount).when(
        F.col("id") < 2 * rows_per_extreme, -max_amount
    )
    for zero_count, expected_count in [
        (6 * rows_per_extreme + 1, 0),
        (6 * rows_per_extreme + 2, 2 * rows_per_extreme),
    ]:
        df = spark.range(2 * rows_per_extreme + zero_count).withColumns(
            {"buyer": F.lit(1), "amount": amount.otherwise(0)}
        )
        assert (
            flag_outliers(df, "buyer", "amount").filter("is_outlier").count()
            == expected_count
        )


def test_each_pass_detects_previously_masked_outliers(spark):
    amounts_df = create_buyer_amounts_df(spark, [1] * 12 + [20, 400, 400, 9_000])
    outliers_df = find_outliers_iteratively(amounts_df, "buyer", "amount", max_passes=9)
    assert collect_sorted_rows(outliers_df, "pass_no", "amount") == [
        (1, 9_000),
        (2, 400),
        (2, 400),
        (3, 20),
    ]
    assert (
        find_outliers_iteratively(amounts_df, "buyer", "amount", max_passes=2).count()
        == 3
    )
