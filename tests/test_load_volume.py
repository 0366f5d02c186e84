"""Tests that warehouse loads avoid unnecessary shuffles and writes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.plans import plan_of, shuffled_columns, count_shuffles_per_scan
from tests.support.tables import (
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql,
    read_committed_rows,
)
from tillhouse.functions.dates import Period
from tillhouse.model.warehouse import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, STG_SALES
from tillhouse.operators import joins
from tillhouse.plans.warehouse import jobs
from tillhouse.plans.warehouse.calendar import extend_calendar
from tillhouse.plans.warehouse.facts import (
    UNLOADED_LINES,
    flag_loaded_lines,
    retry_quarantined_lines,
)
from tillhouse.registry import get_equivalent_sql
from tillhouse.sources.database import Database
from tillhouse.streaming.jobs import stream_fact_load


@pytest.fixture
def as_if_large(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_compression_codecs(files):
    footers = (pq.read_metadata(str(file).removeprefix("file:")) for file in files)
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_nightly_load_writes_zstd_and_quarantines_new_lines_without_shuffle(
    spark, small_shop, target, written, as_if_large
):
    existing_rows = [{"item_id": -1, "order_id": -1, "outcome": "no_date"}]
    Database(spark, target).append(
        UNLOADED_LINES, create_df(spark, UNLOADED_LINES, existing_rows)
    )
    jobs.nightly_run_log(spark, small_shop, target, runs=1)
    *_, quarantined_df = (df for df in written if df.columns == UNLOADED_LINES.columns)
    assert shuffled_columns(quarantined_df) == []
    first_row, *new_rows = read_committed_rows(spark, target, UNLOADED_LINES, "item_id")
    assert first_row == (-1,) and new_rows
    assert get_compression_codecs(Path(target, STG_SALES.name).rglob("*.parquet")) == {
        "ZSTD"
    }


def test_existing_fact_is_copied_into_month_partitions_without_shuffle(
    spark, awkward, target, written
):
    Database(spark, awkward).open_target(target, copies=[FACT_SALES])
    assert list(map(shuffled_columns, written)) == [[]]
    assert read_committed_rows(spark, target, FACT_SALES) == read_committed_rows(
        spark, awkward, FACT_SALES
    )
    expected_partitions = {
        f"month_key={date_key // 100}"
        for (date_key,) in read_committed_rows(spark, target, FACT_SALES, "date_key")
    }
    assert {
        file.parent.name for file in Path(target).rglob("*.parquet")
    } == expected_partitions


def test_lines_outside_fact_order_id_range_are_flagged_new_without_shuffle(
    spark, target, as_if_large
):
    key_pairs = [(None, 1), (1, 1), (2, 1), (2, 2), (3, 1), (4, 1), (5, 1)]
    staged_rows = [
        {"order_id": order_id, "product_id": product_id}
        for order_id, product_id in key_pairs
    ]
    lines_df = Database(spark, target).replace(
        STG_SALES, create_df(spark, STG_SALES, staged_rows)
    )
    products_df = create_df(spark, DIM_PRODUCT, [(7, 1)])

    def flag_lines(*loaded_order_ids):
        fact_rows = [
            {"order_id": order_id, "product_key": 7} for order_id in loaded_order_ids
        ]
        return flag_loaded_lines(
            lines_df, create_df(spark, FACT_SALES, fact_rows), products_df
        )

    assert shuffled_columns(flag_lines()) == []
    assert collect_sorted_rows(flag_lines(None), "is_loaded") == [(False,)] * len(
        key_pairs
    )
    assert 0 in count_shuffles_per_scan(flag_lines(2, 4), STG_SALES.name)
    expected = [(*pair, pair in [(2, 1), (4, 1)]) for pair in key_pairs]
    assert (
        collect_sorted_rows(
            flag_lines(2, 4, None), "order_id", "product_id", "is_loaded"
        )
        == expected
    )


def test_streamed_lines_without_duplicates_join_orders_in_one_shuffle(
    spark, small_shop, target, written, as_if_large
):
    stream_fact_load(spark, small_shop, target, min_batches=1)
    lines_df = next(
        df for df in written if {"item_id", "order_date"} <= set(df.columns)
    )
    assert sum("item_id" in columns for columns in shuffled_columns(lines_df)) == 1
    assert not {"status", "total", "unit_price"} & set(lines_df.columns)


def test_prefilter_applies_only_when_keys_are_broadcastable(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(joins, "BROADCAST_MEMORY_BYTES", 3 * joins.BROADCAST_KEY_BYTES)
    for key_count, expected_count in ((3, 3), (4, 9)):
        filtered_df = joins.prefilter_if_broadcastable(
            spark.range(9), spark.range(key_count), "id"
        )
        assert (
            shuffled_columns(filtered_df) == []
            and filtered_df.count() == expected_count
        )


def test_retried_lines_are_materialized_with_zstd(spark, awkward, target):
    jobs.load_fact(spark, awkward, target)
    transaction = (
        Database(spark, awkward)
        .open_target(target, (DIM_CUSTOMER, DIM_PRODUCT))
        .begin()
    )
    extend_calendar(transaction, Period.year(2023), Period.year(2025))
    retried_df = retry_quarantined_lines(transaction)
    assert ("loaded",) in collect_sorted_rows(retried_df, "outcome")
    assert get_compression_codecs(retried_df.inputFiles()) == {"ZSTD"}


def test_surrogate_key_sort_shuffles_only_required_columns(
    spark, small_shop, target, written
):
    jobs.warehouse_incremental_load(spark, small_shop, target)
    [numbered_df] = [df for df in written if {"item_id", "_slice"} <= set(df.columns)]
    assert shuffled_columns(numbered_df) == [
        {"item_id", *FACT_SALES.columns} - {"sale_key"}
    ]


def test_refresh_does_not_auto_broadcast_product_versions(
    spark, small_shop, target, written
):
    summary_df = jobs.warehouse_refresh_after_repricing(spark, small_shop, target)
    [key_pairs_df] = [df for df in written if df.columns == ["order_id", "product_id"]]
    for plan in map(plan_of, (key_pairs_df, summary_df)):
        assert (
            "SortMergeJoin [product_key" in plan
            and "BroadcastHashJoin [product_key" not in plan
        )


@pytest.mark.parametrize("bitmap_words", [1, joins.BITMAP_WORDS])
def test_staged_lines_are_reduced_to_dimension_members_before_any_shuffle_join(
    spark, awkward, target, written, as_if_large, monkeypatch, bitmap_words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", bitmap_words)
    added_df = jobs.load_dimension_members(spark, awkward, target)
    staging_scan_plans = [
        plan for plan in map(plan_of, written) if f"/{STG_SALES.name}/" in plan
    ]
    assert staging_scan_plans and not any(
        "SortMergeJoin" in plan for plan in staging_scan_plans
    )
    expected = run_sql(awkward, get_equivalent_sql(jobs.load_dimension_members))
    assert_same_table(added_df.toArrow(), expected)


def test_lines_join_products_before_customers_regardless_of_size(
    spark, small_shop, written
):
    jobs.load_fact(spark, small_shop)
    outcomes_df = next(df for df in written if "outcome" in df.columns)
    line_shuffles = [
        columns for columns in shuffled_columns(outcomes_df) if "item_id" in columns
    ]
    assert {"product_key", "customer_key"} & set().union(*line_shuffles) == {
        "product_key"
    }
