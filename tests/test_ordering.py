"""Tests that range-partitioned window functions match Spark's built-ins for any partitioning."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.tables import create_df, collect_sorted_rows
from tillhouse.operators.ordering import (
    ntile_from_position,
    with_group_row_number,
    with_row_number,
    with_ranks,
    with_running_values,
    with_surrogate_keys,
)


@pytest.fixture(params=[1, 5, 40], autouse=True)
def slices(request, configure, monkeypatch):
    """Vary the partition count. At 40, most hold one or two rows, fewer than a window frame spans."""
    monkeypatch.setattr("tillhouse.operators.ordering.ROWS_PER_FURTHER_SLICE", 1)
    configure(
        {
            "spark.sql.shuffle.partitions": str(request.param),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data: half the rows share a team, amounts tie, and the first ten are null."""
    rng = Random(5)
    teams = ["hot", "hot", "hot", "a", "b", None]
    amounts = [
        None,
        Decimal("-1.50"),
        Decimal("2.25"),
        Decimal("7.00"),
        Decimal(10**33) + 1,
    ]
    records = [
        (key * 3, rng.choice(teams), rng.choice(amounts) if key >= 10 else None)
        for key in rng.sample(range(60), 60)
    ]
    return create_df(spark, "id long, team string, amount decimal(38,2)", records)


def test_row_number(rows):
    order_by = [F.col("amount").desc_nulls_last(), "id"]
    expected_df = rows.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by))
    )
    assert collect_sorted_rows(
        with_row_number(rows, order_by, "place")
    ) == collect_sorted_rows(expected_df)


def test_row_number_and_ntile_within_groups(rows):
    team_window = Window.partitionBy("team")
    expected_df = rows.select(
        "*",
        F.row_number().over(team_window.orderBy("id")),
        F.count("*").over(team_window),
        *(
            F.ntile(num_tiles).over(team_window.orderBy("id"))
            for num_tiles in (1, 3, 4, 20)
        ),
    )
    actual_df = with_group_row_number(rows, ["team"], ["id"]).select(
        "*",
        *(
            ntile_from_position(F.col("position"), F.col("group_rows"), num_tiles)
            for num_tiles in (1, 3, 4, 20)
        ),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("order_by", [["id"], ["team", "amount", "id"]])
def test_running_sums_and_bounded_windows(rows, order_by):
    def build_window_columns(window):
        return {
            "before": F.lag("amount", 3).over(window),
            "after": F.lead("id").over(window),
            "around": F.sum("id").over(window.rowsBetween(-2, 3)),
        }

    global_window = Window.orderBy(*order_by)
    expected_df = rows.withColumns(
        {
            "so_far": F.sum("amount").over(global_window),
            **build_window_columns(global_window),
        }
    )
    sums = {"so_far": F.col("amount")}
    actual_df = with_running_values(
        rows, order_by, sums=sums, nearby=build_window_columns, reach=3
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("within", [[], ["team"]])
def test_ranks(rows, within):
    window = Window.partitionBy(*within).orderBy(F.col("amount").desc())
    expected_df = rows.select("*", F.rank().over(window), F.dense_rank().over(window))
    assert collect_sorted_rows(
        with_ranks(rows, "amount", within)
    ) == collect_sorted_rows(expected_df)


def test_surrogate_keys_continue_without_gaps_for_any_partitioning(spark, rows):
    existing_df = create_df(spark, "key long", [(3,), (100,)])
    expected = [(position * 3, 101 + position) for position in range(60)]
    for partitioned_df in (rows.coalesce(1), rows.repartition(7)):
        assert (
            collect_sorted_rows(
                with_surrogate_keys(partitioned_df, ["id"], "key", existing_df),
                "id",
                "key",
            )
            == expected
        )
