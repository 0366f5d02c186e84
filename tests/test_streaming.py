"""Tests that streaming jobs match batch results regardless of batching, arrival order or crashes."""

import os
from copy import copy
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.small_shop import NOON, TABLES
from tests.support.tables import (
    create_arrow_table,
    assert_same_table,
    create_df,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    read_committed_rows,
)
from tillhouse.model.feeds import CUSTOMER_CHANGES, SALE_REQUESTS
from tillhouse.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillhouse.model.warehouse import FACT_SALES
from tillhouse.plans.shop.jobs import cancel_stale_orders
from tillhouse.plans.shop.sales import REJECTED_SALES
from tillhouse.plans.warehouse.facts import UNLOADED_LINES
from tillhouse.registry import get_equivalent_sql
from tillhouse.sources.database import Database, Transaction
from tillhouse.streaming import customers, jobs
from tillhouse.streaming.revenue import DAILY_REVENUE
from tillhouse.streaming.sink import exactly_once
from tillhouse.streaming.source import (
    run_available_now,
    consume_table_stream,
    read_folder_stream,
)


def assert_matches_sql(job, result_df, source):
    assert_same_table(result_df.toArrow(), run_sql(source, get_equivalent_sql(job)))


def append_source_file(shop, table, rows):
    """Simulate a producer appending a file, converting a single-file table to a directory if needed."""
    table_path = Path(shop, f"{table.name}.parquet")
    if table_path.is_file():
        original_file = table_path.rename(Path(shop, "0.parquet"))
        table_path.mkdir()
        original_file.rename(table_path / original_file.name)
    new_file = table_path / f"{len(os.listdir(table_path))}.parquet"
    pq.write_table(create_arrow_table(table.schema, rows), new_file)
    return new_file


@pytest.fixture
def new_batches(spark, target):
    """Return a helper that streams a shop's orders and collects the rows of each new micro-batch."""

    def consume_new_batches(shop, **limits):
        database, batches = Database(spark, target), []

        def collect_batch(transaction, batch_df):
            batches.append(collect_sorted_rows(batch_df))

        consumer = partial(
            exactly_once, database=database, name="copy", apply_batch=collect_batch
        )
        consume_table_stream(
            Database(spark, shop), ORDERS, database, "copy", consumer, **limits
        )
        return batches

    return consume_new_batches


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_register_sales, ORDER_ITEMS),
        (jobs.stream_merge_customers, customers.RECENT_CUSTOMERS),
        (jobs.stream_fact_load, FACT_SALES),
        (jobs.stream_daily_revenue, DAILY_REVENUE),
    ],
)
def test_stream_recovers_from_mid_batch_crash(
    spark, awkward, target, crash, job, table
):
    with crash(table, nth=3):
        job(spark, awkward, target, min_batches=4)
    assert_matches_sql(job, job(spark, awkward, target), awkward)


@pytest.mark.parametrize(
    ("job", "stream"),
    [
        (jobs.stream_fact_load, "fact_load"),
        (jobs.stream_daily_revenue, "daily_revenue"),
    ],
)
def test_committed_batch_is_not_reapplied(
    spark, awkward, target, monkeypatch, job, stream
):
    original_commit = Transaction.commit

    def commit_then_crash(transaction):
        original_commit(transaction)
        if transaction.batches_done(stream):
            raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Transaction, "commit", commit_then_crash)
        job(spark, awkward, target, min_batches=2)
    assert_matches_sql(job, job(spark, awkward, target), awkward)
    assert Database(spark, target).batches_done(stream) == 2


def test_large_file_is_fully_ingested_in_bounded_batches(spark, sample, new_batches):
    file_size = Path(sample, "shop_orders.parquet").stat().st_size
    batches = new_batches(sample, batch_bytes=file_size // 10 + 1)
    orders = read_committed_rows(spark, sample, ORDERS)
    assert len(batches) == 10 and max(map(len, batches)) < len(orders) / 7
    assert sort_rows(row for batch in batches for row in batch) == orders
    assert new_batches(sample) == []


def test_directory_is_streamed_in_place_regardless_of_file_age(
    own_shop, target, new_batches
):
    late_orders = [
        (order_id, 1, date(2025, 2, 1), "pending", 1) for order_id in range(20, 25)
    ]
    for order in late_orders[:4]:
        append_source_file(own_shop, ORDERS, [order])
    assert sorted(map(len, new_batches(own_shop, batch_bytes=1))) == [1, 1, 1, 1, 8]
    os.utime(append_source_file(own_shop, ORDERS, late_orders[4:]), (1, 1))
    assert new_batches(own_shop) == [late_orders[4:]]
    assert not list(Path(target).rglob("*.parquet"))


def test_stream_reads_partitioned_source_table(spark, tmp_path, new_batches):
    orders_df = create_df(spark, ORDERS, TABLES[ORDERS])
    orders_df.write.partitionBy("order_date").parquet(f"{tmp_path}/shop_orders.parquet")
    assert sort_rows(sum(new_batches(str(tmp_path)), [])) == collect_sorted_rows(
        orders_df
    )


def test_source_overwrite_does_not_double_count_orders(spark, tmp_path, target):
    for order_count in (3, 8):
        orders_df = create_df(spark, ORDERS, TABLES[ORDERS][:order_count]).coalesce(1)
        orders_df.write.parquet(f"{tmp_path}/shop_orders.parquet", mode="overwrite")
        daily_revenue_df = jobs.stream_daily_revenue(spark, str(tmp_path), target)
        assert daily_revenue_df.agg(F.sum("order_count")).first()[0] == order_count


def test_revenue_reflects_committed_order_appends_and_overwrites(
    spark, own_shop, target
):
    def refresh_totals():
        daily_revenue_df = jobs.stream_daily_revenue(
            spark, own_shop, target, min_batches=1
        )
        return tuple(
            daily_revenue_df.agg(
                F.count("*"), F.sum("order_count"), F.sum("lost_revenue")
            ).first()
        )

    assert refresh_totals() == (6, 8, 50)
    order_df = create_df(spark, ORDERS, [(9, 1, date(2025, 2, 1), "cancelled", 7)])
    uncommitted_transaction = Database(spark, own_shop).begin()
    uncommitted_transaction.append(ORDERS, order_df)
    Database(spark, own_shop).append(ORDERS, order_df)
    assert refresh_totals() == (7, 9, 57)
    assert Database(spark, target).batches_done("daily_revenue") == 2
    cancel_stale_orders(spark, own_shop, own_shop)
    assert refresh_totals() == (7, 9, 307)


def test_earliest_valid_request_is_registered_and_replays_are_ignored(
    spark, own_shop, target
):
    requests = [
        (request_id, 50, 1, 1, request_id - 1, 9, NOON) for request_id in (3, 2, 1)
    ]
    for mtime, request in enumerate(requests):
        os.utime(append_source_file(own_shop, SALE_REQUESTS, [request]), (mtime, mtime))
    for _ in range(2):
        sales_df = jobs.stream_register_sales(spark, own_shop, target, batch_bytes=1)
        assert collect_sorted_rows(sales_df, "order_id", "request_id") == [(50, 2)]
        append_source_file(own_shop, SALE_REQUESTS, requests)

    shop = Database(spark, target)
    assert shop.batches_done("sale_registration") == 5
    assert shop.row_counts(ORDERS, ORDER_ITEMS) == {
        "shop_orders": 9,
        "shop_order_items": 12,
    }
    reasons = collect_sorted_rows(shop.read(REJECTED_SALES), "request_id", "outcome")
    assert reasons == [(1, "bad_quantity"), (3, "duplicate_order")]


def test_out_of_order_changes_do_not_overwrite_newer_values(
    spark, awkward, tmp_path, target
):
    shop = Database(spark, awkward)
    database = Database(spark, target)
    input_dir = str(tmp_path / "in")
    customers.seed(database, shop.read(CUSTOMERS))
    for day_offset in (5, 3, 1, 0):
        start_date = F.date_add(F.lit("2024-09-30"), day_offset)
        changes_df = shop.read(CUSTOMER_CHANGES).filter(
            F.datediff("changed_at", start_date).isin(0, 1)
        )
        changes_df.write.parquet(input_dir, mode="append")
        stream_df = read_folder_stream(spark, input_dir, CUSTOMER_CHANGES)
        run_available_now(customers.merge_writer(stream_df, database, fold_every=3))
        assert database.read(customers.RECENT_CUSTOMERS).isEmpty() == (day_offset == 1)
    assert_matches_sql(
        jobs.stream_merge_customers, customers.read_current_customers(database), awkward
    )


def test_streamed_facts_are_appended_with_new_surrogate_keys(spark, awkward, target):
    streamed_df = jobs.stream_fact_load(spark, awkward, target, min_batches=2)
    existing_facts = read_committed_rows(spark, awkward, FACT_SALES)
    all_facts = read_committed_rows(spark, target, FACT_SALES)
    appended_facts = sort_rows(fact[1:] for fact in all_facts[len(existing_facts) :])
    assert all_facts[: len(existing_facts)] == existing_facts
    assert appended_facts == collect_sorted_rows(streamed_df, *FACT_SALES.columns[1:])
    assert len({fact[0] for fact in all_facts}) == len(all_facts)
    reasons = {
        outcome
        for (outcome,) in read_committed_rows(spark, target, UNLOADED_LINES, "outcome")
    }
    assert reasons == {"no_customer", "no_product", "no_date", "overflow"}


def test_duplicate_line_loads_once_and_batches_do_not_scan_for_max_key(
    spark, own_shop, target, monkeypatch
):
    original_highest_key = Transaction.highest_key

    def get_highest_key_without_scan(transaction, table):
        if spark.streams.active:
            transaction = copy(transaction)
            transaction.read = None
        return original_highest_key(transaction, table)

    monkeypatch.setattr(Transaction, "highest_key", get_highest_key_without_scan)
    first_line = (101, 4, 3, 1, 5)
    second_line = (102, 4, 3, 1, 5)
    for lines in (
        [first_line, first_line],
        [*TABLES[ORDER_ITEMS], first_line, second_line],
    ):
        append_source_file(own_shop, ORDER_ITEMS, lines)
        streamed_df = jobs.stream_fact_load(spark, own_shop, target, min_batches=1)
    assert collect_sorted_rows(streamed_df, "item_id") == [(101,), (102,)]
    assert read_committed_rows(spark, target, FACT_SALES, "sale_key")[-3:] == [
        (9,),
        (10,),
        (11,),
    ]
    assert read_committed_rows(spark, target, UNLOADED_LINES, "item_id") == [
        (40,),
        (70,),
        (80,),
        (95,),
    ]


def test_small_file_compaction_preserves_rows(spark, awkward, target, monkeypatch):
    monkeypatch.setattr("tillhouse.streaming.sink.MERGE_FILES_EVERY", 2)
    streamed_df = jobs.stream_fact_load(spark, awkward, target, min_batches=3)
    assert_matches_sql(jobs.stream_fact_load, streamed_df, awkward)
    assert len(Database(spark, target).locations(FACT_SALES)) == 2
