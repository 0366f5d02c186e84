from pyspark.sql import functions as F

from tests.support.tables import create_df, collect_sorted_rows
from tillhouse.operators.changes import (
    delete_where,
    update_from,
    update_where,
    upsert_latest,
)

PAIRS_SCHEMA = "id int, a int, b int"


def test_update_where_uses_original_values_and_flags_changed_rows(spark):
    df = create_df(
        spark, PAIRS_SCHEMA, [(1, 1, 2), (2, 5, 5), (3, None, 7), (4, 1, None)]
    )
    swapped_df = update_where(df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")})
    expected = [
        (1, 2, 1, True),
        (2, 5, 5, False),
        (3, None, 7, False),
        (4, None, 1, True),
    ]
    assert collect_sorted_rows(swapped_df) == expected


def test_update_from_can_set_nulls(spark):
    df = create_df(spark, PAIRS_SCHEMA, [(1, 1, 1), (2, 2, 2)])
    updates_df = create_df(spark, PAIRS_SCHEMA, [(1, None, 9), (3, 3, 3)])
    result_df = update_from(df, updates_df, "id", ["a"])
    assert collect_sorted_rows(result_df) == [(1, None, 1, True), (2, 2, 2, False)]


def test_delete_where_keeps_rows_when_condition_is_null(spark):
    df = create_df(spark, PAIRS_SCHEMA, [(1, 0, 0), (2, None, 0), (3, 1, 0)])
    assert collect_sorted_rows(delete_where(df, F.col("a") == 0), "id") == [(2,), (3,)]


def test_upsert_keeps_latest_record_per_key(spark):
    df = create_df(spark, PAIRS_SCHEMA, [(1, None, 10), (2, 5, 20), (3, 5, 30)])
    changes_df = create_df(
        spark, PAIRS_SCHEMA, [(1, 1, 11), (2, 4, 21), (4, 1, 40), (4, 2, None)]
    )
    merged_df = upsert_latest(df, changes_df, "id", ["a"])
    assert collect_sorted_rows(merged_df) == [
        (1, 1, 11),
        (2, 5, 20),
        (3, 5, 30),
        (4, 2, None),
    ]
