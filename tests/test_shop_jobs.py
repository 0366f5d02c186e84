"""Tests for shop job outputs, atomicity and idempotency."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.plans import find_file_scans
from tests.support.tables import (
    sort_rows,
    collect_sorted_rows,
    read_committed_rows,
    write_tables,
)
from tillhouse.model.shop import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_TABLES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from tillhouse.model.table import SchemaMismatch
from tillhouse.plans.constraints import ENFORCED_RULES
from tillhouse.plans.shop import jobs, maintenance
from tillhouse.plans.shop.requests import REJECTED_REQUESTS
from tillhouse.plans.shop.sales import REJECTED_SALES
from tillhouse.plans.shop.setup import get_quarantine_table
from tillhouse.sources.database import Database


@pytest.fixture
def added(spark, awkward, target):
    """Return a helper that lists rows added to a target table and asserts none were removed."""

    def get_added_rows(table):
        before, after = (
            Counter(read_committed_rows(spark, root, table))
            for root in (awkward, target)
        )
        assert before <= after
        return sort_rows((after - before).elements())

    return get_added_rows


def test_setup_splits_every_table_into_valid_and_quarantined_rows(
    spark, awkward, target
):
    for _ in range(2):
        jobs.shop_setup_load(spark, awkward, target, namespace="fresh")
        for table in SHOP_TABLES:
            loaded_rows = collect_sorted_rows(spark.table(f"fresh.{table.name}"))
            quarantined_rows = read_committed_rows(
                spark, target, get_quarantine_table(table), *table.columns
            )
            assert sort_rows(loaded_rows + quarantined_rows) == read_committed_rows(
                spark, awkward, table
            )
    ENFORCED_RULES.require(Database(spark, target).read)
    reasons = read_committed_rows(
        spark, target, get_quarantine_table(ORDERS), "broken_rules"
    )
    assert (
        ["shop_orders.customer_id.foreign_key", "shop_orders.status.check"],
    ) in reasons


def test_setup_scans_order_lines_once_in_full_and_once_for_keys(
    spark, awkward, target, written
):
    jobs.shop_setup_load(spark, awkward, target)
    scans = [scan for df in written for scan in find_file_scans(df, "item_id")]
    line_scans = [scan for scan in scans if ORDER_ITEMS.name in scan]
    assert sorted("unit_price" in scan for scan in line_scans) == [False, True]


def test_setup_writes_nothing_on_source_schema_mismatch(spark, tmp_path, target):
    source = write_tables(tmp_path / "source", {})
    path = f"{source}/{ORDERS.name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns("total"), path)
    with pytest.raises(SchemaMismatch):
        jobs.shop_setup_load(spark, source, target)
    assert not Database(spark, target).exists(CUSTOMERS)


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.insert_customers, CUSTOMERS), (jobs.insert_products, PRODUCTS)],
)
def test_each_request_is_inserted_or_quarantined_once(
    spark, awkward, target, added, job, table
):
    outcomes_df = job(spark, awkward, target)
    assert collect_sorted_rows(job(spark, awkward, target)) == collect_sorted_rows(
        outcomes_df
    )

    is_inserted = F.col("outcome") == "inserted"
    assert [row[:1] for row in added(table)] == collect_sorted_rows(
        outcomes_df.filter(is_inserted), table.key
    )
    rejected_rows = collect_sorted_rows(
        outcomes_df.filter(~is_inserted), "request_id", "outcome"
    )
    assert (
        read_committed_rows(spark, target, REJECTED_REQUESTS, "request_id", "outcome")
        == rejected_rows
    )


def test_batches_commit_orders_and_lines_atomically(
    spark, awkward, target, added, crash
):
    Database(spark, awkward).open_target(target, copies=ORDER_TABLES)
    with crash(ORDER_ITEMS):
        jobs.commit_order_batches(spark, awkward, target)
    assert added(ORDERS) == added(ORDER_ITEMS) == []

    jobs.commit_order_batches(spark, awkward, target)
    batches = jobs.commit_order_batches(spark, awkward, target).collect()
    orders, lines = added(ORDERS), added(ORDER_ITEMS)
    assert (
        len(orders) == sum(batch.order_rows for batch in batches if batch.committed) > 0
    )
    assert (
        len(lines) == sum(batch.line_rows for batch in batches if batch.committed) > 0
    )

    totals = Counter()
    for _, order_id, _, quantity, unit_price in lines:
        totals[order_id] += quantity * unit_price
    assert {order[0]: order[-1] for order in orders if order[-1] is not None} == dict(
        totals
    )

    rejected_counts = Counter(
        batch_id
        for (batch_id,) in read_committed_rows(
            spark, target, REJECTED_REQUESTS, "batch_id"
        )
    )
    failed_batches = (batch for batch in batches if not batch.committed)
    assert rejected_counts == {
        batch.batch_id: batch.order_rows + batch.line_rows for batch in failed_batches
    }


def test_sale_commits_order_and_line_atomically(spark, awkward, target, added, crash):
    Database(spark, awkward).open_target(target, copies=ORDER_TABLES)
    with crash(ORDERS):
        jobs.register_sales(spark, awkward, target)
    assert added(ORDERS) == added(ORDER_ITEMS) == []

    outcomes_df = jobs.register_sales(spark, awkward, target)
    assert collect_sorted_rows(
        jobs.register_sales(spark, awkward, target)
    ) == collect_sorted_rows(outcomes_df)
    is_registered = F.col("outcome") == "registered"
    sales = collect_sorted_rows(outcomes_df.filter(is_registered), "order_id", "total")
    assert [(order[0], order[-1]) for order in added(ORDERS)] == sales
    assert [(line[1], line[3] * line[4]) for line in added(ORDER_ITEMS)] == sales
    rejected_rows = collect_sorted_rows(
        outcomes_df.filter(~is_registered), "request_id", "outcome"
    )
    assert (
        read_committed_rows(spark, target, REJECTED_SALES, "request_id", "outcome")
        == rejected_rows
    )


def test_in_place_cancellation_respects_age_limit_and_logs_each_run(spark, tmp_path):
    orders = [(day, 1, date(2024, 12, day), "pending", None) for day in (14, 15, 16)]
    shop = write_tables(tmp_path, {ORDERS: orders})
    for limit_days in (31, 30, 30):
        jobs.cancel_stale_orders(spark, shop, shop, limit_days=limit_days)
    statuses = read_committed_rows(spark, shop, ORDERS, "order_id", "status")
    assert statuses == [(14, "cancelled"), (15, "cancelled"), (16, "pending")]
    runs = sorted(
        read_committed_rows(spark, shop, maintenance.CANCELLATION_RUNS),
        key=lambda run: run[-1],
    )
    assert [run[:2] for run in runs] == [(1, 31), (1, 30), (0, 30)]


@pytest.mark.parametrize(
    ("job", "table", "untouched"),
    [
        (
            jobs.recompute_order_totals,
            ORDERS,
            ["order_id", "customer_id", "order_date", "status"],
        ),
        (
            jobs.update_customer_addresses,
            CUSTOMERS,
            ["customer_id", "customer_name", "email"],
        ),
    ],
)
def test_update_is_idempotent(spark, awkward, target, job, table, untouched):
    assert job(spark, awkward, target).filter("changed").count() > 0
    assert job(spark, awkward, target).filter("changed").count() == 0
    assert read_committed_rows(spark, target, table, *untouched) == read_committed_rows(
        spark, awkward, table, *untouched
    )


def test_selected_order_totals_are_recomputed_unless_they_overflow(spark, tmp_path):
    orders = [
        (order_id, 1, date(2024, 1, 1), "pending", 1) for order_id in (1, 2, 3, 4)
    ]
    items = [(1, 1, 1, 2, Decimal("0.75")), (2, 2, 1, 2, 50_000_000), (3, 4, 1, 1, 9)]
    shop = write_tables(tmp_path, {ORDERS: orders, ORDER_ITEMS: items})
    jobs.recompute_order_totals(spark, shop, shop, only="order_id < 4")
    expected_totals = [(1, Decimal("1.50")), (2, 1), (3, None), (4, 1)]
    assert (
        read_committed_rows(spark, shop, ORDERS, "order_id", "total") == expected_totals
    )
    assert read_committed_rows(spark, shop, maintenance.OVERSIZED_ORDERS) == [
        (2, 1, 100_000_000)
    ]


def test_invalid_lines_are_removed_and_totals_updated_atomically(
    spark, tmp_path, crash
):
    orders = [
        (order_id, 1, date(2024, 1, 1), "pending", 1) for order_id in (1, 2, 3, 4, 5)
    ]
    valid_lines = [
        (1, 1, 1, 2, 4),
        (2, 3, 1, 1, 60_000_000),
        (3, 3, 1, 1, 60_000_000),
        (4, 4, 1, 1, 9),
    ]
    invalid_lines = [
        (5, 1, 1, 0, 4),
        (6, 2, 9, 1, 4),
        (7, 3, 1, 2, 60_000_000),
        (8, 77, 1, -1, 4),
    ]
    tables = {
        ORDERS: orders,
        ORDER_ITEMS: valid_lines + invalid_lines,
        PRODUCTS: [(1, "Saw", 1, 30, 5)],
    }
    shop = write_tables(tmp_path, tables)
    with crash(ORDERS):
        jobs.remove_bad_order_lines(spark, shop, shop)
    assert read_committed_rows(spark, shop, ORDER_ITEMS) == valid_lines + invalid_lines

    assert collect_sorted_rows(
        jobs.remove_bad_order_lines(spark, shop, shop).drop("old_total")
    ) == [
        (1, 1, 1, 8),
        (2, 1, 0, None),
        (3, 1, 2, 1),
        (4, 0, 1, 1),
        (5, 0, 0, 1),
    ]
    assert read_committed_rows(spark, shop, maintenance.OVERSIZED_ORDERS) == [
        (3, 1, 120_000_000)
    ]
    rerun_df = jobs.remove_bad_order_lines(spark, shop, shop)
    assert rerun_df.filter("removed_lines > 0 OR NOT total <=> old_total").isEmpty()
    assert read_committed_rows(spark, shop, ORDER_ITEMS) == valid_lines
    assert read_committed_rows(
        spark, shop, maintenance.REMOVED_ITEMS, "item_id", "reason"
    ) == [
        (5, "bad_quantity"),
        (6, "unknown_product"),
        (7, "overflow"),
        (8, "bad_quantity"),
    ]


def test_interrupted_purge_completes_on_rerun_without_orphaning_lines(
    spark, awkward, target, crash
):
    def find_orphaned_lines(root):
        order_ids = {
            order_id
            for (order_id,) in read_committed_rows(spark, root, ORDERS, "order_id")
        }
        return [
            line
            for line in read_committed_rows(spark, root, ORDER_ITEMS)
            if line[1] not in order_ids
        ]

    Database(spark, awkward).open_target(target, copies=ORDER_TABLES)
    with crash(ORDER_ITEMS):
        jobs.purge_void_orders(spark, awkward, target)
    assert find_orphaned_lines(target) == find_orphaned_lines(awkward)
    assert (0,) not in collect_sorted_rows(
        jobs.purge_void_orders(spark, awkward, target), "rows_deleted"
    )
    assert collect_sorted_rows(
        jobs.purge_void_orders(spark, awkward, target), "rows_deleted"
    ) == [(0,), (0,)]
    assert find_orphaned_lines(target) == find_orphaned_lines(awkward)


def test_only_unblocked_customers_are_deleted(spark, awkward, target):
    outcomes_df = jobs.delete_customers_restricted(spark, awkward, target)
    deleted_ids = {
        customer_id
        for (customer_id,) in collect_sorted_rows(
            outcomes_df.filter("outcome = 'deleted'"), "customer_id"
        )
    }
    remaining_rows = [
        row
        for row in read_committed_rows(spark, awkward, CUSTOMERS)
        if row[0] not in deleted_ids
    ]
    assert (
        deleted_ids and read_committed_rows(spark, target, CUSTOMERS) == remaining_rows
    )
