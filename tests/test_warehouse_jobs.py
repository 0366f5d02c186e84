"""Tests for warehouse job output, failure recovery and idempotency."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.plans import plan_of, count_shuffles_per_scan
from tests.support.tables import (
    create_df,
    collect_sorted_rows,
    read_committed_rows,
    write_tables,
)
from tillhouse.defaults import CALENDAR_PERIOD, RUN_DATE
from tillhouse.functions.dates import Period
from tillhouse.model.feeds import CUSTOMER_CHANGES, PRODUCT_CHANGES
from tillhouse.model.shop import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.model.warehouse import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    PERSISTENT_TABLES,
    STG_ORDERS,
    STG_SALES,
)
from tillhouse.operators.changes import update_where
from tillhouse.plans.quality import jobs as quality
from tillhouse.plans.reports import jobs as reports
from tillhouse.plans.warehouse import jobs
from tillhouse.plans.warehouse.corrections import UNPOSTED_CORRECTIONS
from tillhouse.plans.warehouse.dimensions import repair_version_ranges
from tillhouse.plans.warehouse.facts import UNLOADED_LINES, find_new_order_products
from tillhouse.plans.warehouse.load import load_staged, load_warehouse
from tillhouse.plans.warehouse.staging import stage_orders
from tillhouse.sources.database import Database

SIGNUP_DATE = date(2023, 5, 1)
CHANGED_AT = datetime(2025, 1, 2, 9, 30)


@pytest.fixture
def shop(tmp_path):
    """Create a shop database small enough to verify by hand. Customer data is synthetic."""
    tables = {
        CATEGORIES: [(1, "Tools"), (2, "Toys")],
        CUSTOMERS: [
            (1, "Ada", None, "Lago", "SP", SIGNUP_DATE),
            (2, "Bo", "", "Serra", "MG", SIGNUP_DATE),
        ],
        PRODUCTS: [(1, "Saw", 1, 30, 5), (2, "Kite", 2, 8, 0)],
        ORDERS: [
            (1, 1, date(2024, 1, 5), "delivered", 58),
            (2, 2, date(2024, 12, 31), "delivered", 8),
            (3, 1, date(2025, 1, 2), "delivered", 8),
            (4, 2, date(2024, 1, 6), "cancelled", 30),
        ],
        ORDER_ITEMS: [
            (1, 1, 1, 1, 25),
            (2, 1, 1, 1, 25),
            (3, 1, 2, 1, 8),
            (4, 2, 2, 1, 8),
            (5, 2, 2, 200, 999_999),
            (6, 3, 2, 1, 8),
            (7, 4, 1, 1, 30),
        ],
        CUSTOMER_CHANGES: [(1, 1, "Ada", "Porto", "RJ", CHANGED_AT)],
        PRODUCT_CHANGES: [(1, 1, "Saw", "Tools", 35, CHANGED_AT)],
    }
    return write_tables(tmp_path / "shop", tables)


def append_saw_order(spark, shop, order_date):
    with Database(spark, shop).begin() as txn:
        txn.append(
            ORDERS, create_df(spark, ORDERS, [(9, 1, order_date, "delivered", 35)])
        )
        txn.append(ORDER_ITEMS, create_df(spark, ORDER_ITEMS, [(90, 9, 1, 1, 35)]))


def read_history_tables(spark, root):
    existing_tables = filter(Database(spark, root).holds, PERSISTENT_TABLES)
    return {
        table.name: read_committed_rows(spark, root, table) for table in existing_tables
    }


def test_initial_load_accounts_for_every_order_line(spark, shop, target):
    result = load_warehouse(
        Database(spark, shop), Database(spark, target), RUN_DATE, CALENDAR_PERIOD
    )
    assert result.row_counts == {
        "dim_date": 366,
        "stg_sales": 6,
        "dim_customer": 2,
        "dim_product": 2,
        "fact_sales": 4,
        "unloaded_lines": 2,
    }
    assert read_committed_rows(spark, target, FACT_SALES) == [
        (1, 1, 1, 20240105, 1, 1, 25),
        (2, 1, 1, 20240105, 1, 1, 25),
        (3, 1, 2, 20240105, 1, 1, 8),
        (4, 2, 2, 20241231, 2, 1, 8),
    ]
    assert quality.check_foreign_keys(spark, shop, warehouse=target).isEmpty()
    reconciled_df = reports.reconcile_warehouse(spark, shop, warehouse=target)
    assert collect_sorted_rows(reconciled_df) == [
        ("Tools", 50, 50, 0, True),
        ("Toys", 8, 8, 0, True),
    ]


def test_order_line_stays_quarantined_until_loaded(spark, shop, target):
    def read_quarantined_lines():
        return read_committed_rows(spark, target, UNLOADED_LINES, "item_id", "outcome")

    jobs.warehouse_first_load(spark, shop, target)
    assert read_quarantined_lines() == [(5, "overflow"), (6, "no_date")]
    new_facts_df = jobs.warehouse_incremental_load(
        spark, shop, target, calendar=Period.year(2025)
    )
    assert collect_sorted_rows(new_facts_df, "sale_key", "date_key") == [(5, 20250102)]
    assert read_quarantined_lines() == [(5, "overflow")]
    assert len(read_committed_rows(spark, target, DIM_DATE)) == 366 + 365


def test_only_new_sales_reference_new_dimension_versions(spark, shop, target):
    jobs.warehouse_first_load(spark, shop, target, run_date=date(2025, 1, 1))
    jobs.scd_mixed_customer_changes(spark, shop, target)
    append_saw_order(spark, shop, date(2024, 2, 1))
    products_df = jobs.warehouse_refresh_after_repricing(spark, shop, target)

    assert collect_sorted_rows(products_df) == [
        (1, 2, 35, 3, 1, 85),
        (2, 1, 8, 2, 0, 16),
    ]
    cities = collect_sorted_rows(
        reports.sales_history(spark, target), "order_id", "city"
    )
    assert cities == [(1, "Lago"), (1, "Lago"), (1, "Lago"), (2, "Serra"), (9, "Porto")]
    assert quality.check_dimension_versions(spark, target).isEmpty()


def test_resumed_load_matches_uninterrupted_load(
    spark, awkward, tmp_path, target, crash
):
    baseline_dir = str(tmp_path / "uninterrupted")
    jobs.warehouse_incremental_load(spark, awkward, baseline_dir)
    Database(spark, awkward).open_target(target, copies=PERSISTENT_TABLES)
    with crash(FACT_SALES):
        jobs.warehouse_incremental_load(spark, awkward, target)
    expected = read_history_tables(spark, baseline_dir)
    original = read_history_tables(spark, awkward)
    assert read_history_tables(spark, target) == {
        **expected,
        "fact_sales": original["fact_sales"],
    }

    load_staged(Database(spark, target), RUN_DATE)
    assert read_history_tables(spark, target) == expected
    assert all(set(original[name]) < set(rows) for name, rows in expected.items())


@pytest.mark.parametrize(
    "job", [jobs.warehouse_refresh_after_repricing, jobs.load_fact]
)
def test_load_is_idempotent(spark, awkward, target, job):
    job(spark, awkward, target)
    snapshot = read_history_tables(spark, target), read_committed_rows(
        spark, target, UNLOADED_LINES
    )
    job(spark, awkward, target)
    assert (
        read_history_tables(spark, target),
        read_committed_rows(spark, target, UNLOADED_LINES),
    ) == snapshot


def test_new_dimension_versions_do_not_reuse_orphan_fact_keys(spark, shop, target):
    orphan_df = create_df(spark, FACT_SALES, [(1, 40, 50, 20240105, 1, 1, Decimal(1))])
    Database(spark, target).append(FACT_SALES, orphan_df)
    jobs.warehouse_incremental_load(spark, shop, target)
    assert read_committed_rows(spark, target, DIM_CUSTOMER, "customer_key") == [
        (41,),
        (42,),
    ]
    assert read_committed_rows(spark, target, DIM_PRODUCT, "product_key") == [
        (51,),
        (52,),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.merge_customer_changes, DIM_CUSTOMER),
        (jobs.merge_deactivate_missing, DIM_CUSTOMER),
        (jobs.merge_delete_missing, DIM_CUSTOMER),
        (jobs.scd1_correct_names, DIM_CUSTOMER),
        (jobs.scd_mixed_customer_changes, DIM_CUSTOMER),
        (jobs.scd2_product_prices, DIM_PRODUCT),
        (jobs.repair_dimension_versions, DIM_PRODUCT),
    ],
)
def test_merge_is_atomic_and_idempotent(spark, sample, target, crash, job, table):
    Database(spark, sample).open_target(target, copies=[table])
    with crash(table):
        job(spark, sample, target)
    assert read_committed_rows(spark, target, table) == read_committed_rows(
        spark, sample, table
    )
    job(spark, sample, target)
    merged = read_committed_rows(spark, target, table)
    job(spark, sample, target)
    assert (
        read_committed_rows(spark, target, table)
        == merged
        != read_committed_rows(spark, sample, table)
    )


def test_scd2_replay_builds_valid_history_and_protects_referenced_keys(
    spark, awkward, target
):
    version_count = jobs.scd2_replay_price_history(spark, awkward, target).count()
    keys = read_committed_rows(spark, target, DIM_PRODUCT, "product_key")
    (max_referenced_key,) = read_committed_rows(
        spark, awkward, FACT_SALES, "product_key"
    )[-1]
    assert keys == [
        (max_referenced_key + offset + 1,) for offset in range(version_count)
    ]
    Database(spark, target).create(DIM_CUSTOMER)
    assert quality.check_dimension_versions(spark, target).isEmpty()

    Database(spark, awkward).open_target(target, copies=[FACT_SALES])
    with pytest.raises(ValueError, match="facts point to the present keys"):
        jobs.scd2_replay_price_history(spark, awkward, target)


def test_staging_and_date_dimension_are_overwritten_on_each_run(
    spark, awkward, shop, target
):
    jobs.stage_sales(spark, awkward, target)
    jobs.stage_sales(spark, shop, target)
    timestamps = read_committed_rows(spark, target, STG_SALES, "loaded_at")
    assert (
        len(timestamps) == 6
        and len(set(timestamps)) == 1
        and isinstance(timestamps[0][0], datetime)
    )

    jobs.build_date_dimension(spark, shop, target)
    jobs.build_date_dimension(spark, shop, target, Period.day(date(2024, 2, 29)))
    leap_day = (20240229, date(2024, 2, 29), 2024, 2, 29, 1, "February", "Thursday")
    assert read_committed_rows(spark, target, DIM_DATE) == [leap_day]


def test_daily_reload_stages_only_late_arriving_orders(spark, shop, target):
    day = Period.day(date(2024, 1, 5))
    warehouse = Database(spark, target)
    assert stage_orders(Database(spark, shop), warehouse, day).count() == 1
    initial_rows = read_committed_rows(spark, target, STG_ORDERS)
    append_saw_order(spark, shop, day.start)
    assert stage_orders(Database(spark, shop), warehouse, day).count() == 1

    for _ in range(2):
        staged_df = jobs.backfill_order_staging(spark, shop, target, daily_loads=())
    expected_flags = [(1, False), (2, True), (3, True), (4, True), (9, False)]
    assert collect_sorted_rows(staged_df, "order_id", "backfilled") == expected_flags
    assert collect_sorted_rows(staged_df)[:1] == initial_rows


def test_scd2_expires_and_inserts_versions_atomically(spark, own_shop, crash):
    original_rows = read_committed_rows(spark, own_shop, DIM_CUSTOMER)
    with crash(DIM_CUSTOMER):
        jobs.scd2_new_customer_versions(spark, own_shop, own_shop)
    assert read_committed_rows(spark, own_shop, DIM_CUSTOMER) == original_rows
    jobs.scd2_new_customer_versions(spark, own_shop, own_shop)
    active_flags = read_committed_rows(
        spark, own_shop, DIM_CUSTOMER, "customer_key", "is_active"
    )
    assert active_flags == [(1, False), (2, False), (3, False), (4, True), (5, True)]


def test_version_repair_reports_updates_and_removes_overlaps_and_gaps(
    spark, awkward, target
):
    warehouse = Database(spark, awkward).open_target(
        target, (DIM_CUSTOMER, DIM_PRODUCT)
    )
    update_counts = repair_version_ranges(warehouse)
    assert update_counts == {
        name: len(
            set(read_committed_rows(spark, target, table))
            - set(read_committed_rows(spark, awkward, table))
        )
        for name, table in (("customer", DIM_CUSTOMER), ("product", DIM_PRODUCT))
    }
    violations_df = quality.check_dimension_versions(spark, target)
    assert violations_df.filter(
        "overlap_count + gap_count > 0 OR active_versions > 1"
    ).isEmpty()
    assert repair_version_ranges(warehouse) == {"customer": 0, "product": 0}


def test_load_sorts_only_loadable_lines_and_shuffles_fact_table_twice(
    spark, shop, target, written, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    jobs.warehouse_first_load(spark, shop, target)
    [key_assignment_plan] = [
        plan_of(df) for df in written if {"item_id", "_slice"} <= set(df.columns)
    ]
    assert "EqualTo(outcome,loaded)" in key_assignment_plan

    warehouse = Database(spark, target)
    pairs_df = find_new_order_products(
        *warehouse.read_each(STG_SALES, FACT_SALES, DIM_PRODUCT)
    )
    assert count_shuffles_per_scan(pairs_df, "fact_sales") == [
        2
    ] and collect_sorted_rows(pairs_df) == [(3, 2)]
    jobs.warehouse_incremental_load(spark, shop, target)
    quarantine_paths = Database(spark, target).locations(UNLOADED_LINES)
    assert quarantine_paths[:1] == warehouse.locations(UNLOADED_LINES)


def test_retry_runs_without_source_tables_and_recovers_from_failure(
    spark, shop, target, crash
):
    def retry():
        retried_df = jobs.warehouse_retry_unloaded(
            spark, target, target, load_first=False
        )
        return collect_sorted_rows(retried_df, "item_id", "outcome", "sale_key")

    jobs.warehouse_first_load(spark, shop, target)
    with crash(UNLOADED_LINES):
        retry()
    assert retry() == [(5, "overflow", None), (6, "loaded", 5)]
    assert retry() == [(5, "overflow", None)]
    counts = Database(spark, target).row_counts(DIM_DATE, FACT_SALES, UNLOADED_LINES)
    assert counts == {"dim_date": 366 + 365, "fact_sales": 5, "unloaded_lines": 1}


def test_weekday_revenue_covers_all_years_using_date_dimension(spark, shop, target):
    jobs.warehouse_retry_unloaded(spark, shop, target)
    warehouse = Database(spark, target)
    dates_df = warehouse.read(DIM_DATE).withColumn(
        "weekday_name", F.substring("weekday_name", 1, 2)
    )
    warehouse.replace(DIM_DATE, dates_df.filter("date_key <> 20241231"))
    assert collect_sorted_rows(reports.weekday_revenue(spark, target)) == [
        (2024, 1, "Fr", 58, 3),
        (2024, 4, "Tuesday", 8, 1),
        (2025, 1, "Th", 8, 1),
    ]
    assert reports.weekday_revenue(spark, target, Period.year(2025)).count() == 1


def test_fact_check_reports_mismatched_fields_in_any_year(spark, shop, target):
    def collect_findings(**options):
        findings_df = quality.check_fact_sales(spark, shop, target, **options).filter(
            "order_id = 3"
        )
        return collect_sorted_rows(findings_df, "finding", "differences")

    jobs.warehouse_first_load(spark, shop, target)
    assert (collect_findings(), collect_findings(period=CALENDAR_PERIOD)) == (
        [("not_loaded", None)],
        [],
    )
    jobs.warehouse_retry_unloaded(spark, target, target, load_first=False)
    assert collect_findings() == []

    warehouse = Database(spark, target)
    valid_df = warehouse.read(FACT_SALES)
    for column, value, expected_difference in [
        ("quantity", 5, "quantity"),
        ("quantity", None, "quantity"),
        ("amount", 9, "amount"),
        ("date_key", 20240702, "day"),
        ("customer_key", 2, "customer"),
        ("customer_key", 99, "customer"),
    ]:
        modified_df = update_where(
            valid_df, F.col("order_id") == 3, {column: F.lit(value)}
        )
        warehouse.replace(FACT_SALES, modified_df)
        assert collect_findings() == [("differs", expected_difference)]


def test_posting_corrections_is_atomic_and_idempotent(spark, own_shop, crash):
    overflow_df = create_df(spark, ORDER_ITEMS, [(11, 1, 1, 2, 60_000_000)])
    Database(spark, own_shop).append(ORDER_ITEMS, overflow_df)
    original_facts = read_committed_rows(spark, own_shop, FACT_SALES)
    with crash(UNPOSTED_CORRECTIONS):
        jobs.warehouse_post_corrections(spark, own_shop, own_shop)
    assert read_committed_rows(spark, own_shop, FACT_SALES) == original_facts

    for posted_count in (3, 0):
        corrections_df = jobs.warehouse_post_corrections(spark, own_shop, own_shop)
        assert (
            collect_sorted_rows(corrections_df, "posted")
            == [(False,)] + [(True,)] * posted_count
        )
    assert read_committed_rows(spark, own_shop, FACT_SALES)[:-3] == original_facts
    unposted_rows = read_committed_rows(spark, own_shop, UNPOSTED_CORRECTIONS)
    assert unposted_rows == [(1, 1, 1, 20240105, 1, 2, 120_000_000)]
    findings_df = quality.check_fact_sales(spark, own_shop).filter("facts > 0")
    assert collect_sorted_rows(findings_df, "order_id", "product_id", "finding") == [
        (1, 1, "differs"),
        (1, 3, "offset"),
        (4, 6, "offset"),
        (6, 1, "offset"),
    ]


def test_failed_nightly_run_retains_log_of_completed_steps(
    spark, small_shop, target, crash
):
    with crash(STG_SALES):
        jobs.nightly_run_log(spark, small_shop, target)
    log_df = jobs.nightly_run_log(spark, small_shop, target, runs=1).filter(
        "logged_at IS NOT NULL"
    )
    affected_counts = [
        row[::2]
        for row in collect_sorted_rows(log_df, "run_no", "step_no", "affected_rows")
    ]
    assert affected_counts == [
        (1, 1),
        (1, 7),
        (2, 0),
        (2, 0),
        (2, 6),
        (2, 1),
        (2, 1),
        (2, 1),
    ]
    tables = (ORDERS, STG_ORDERS, STG_SALES, *PERSISTENT_TABLES)
    logged_counts = dict(
        collect_sorted_rows(log_df.filter("run_no = 2"), "table_name", "stored_rows")
    )
    assert Database(spark, target).row_counts(*tables) == logged_counts
