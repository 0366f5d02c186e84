"""Tests for report view names, parameters and query plans. Default results are tested separately."""

from datetime import date

import pytest

from tests.support.plans import (
    get_shuffle_bytes_per_task,
    plan_of,
    find_file_scans,
    count_shuffles_per_scan,
)
from tests.support.tables import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    read_committed_rows,
)
from tillhouse.functions.dates import Period
from tillhouse.functions.labels import FINE_PRICE_BANDS
from tillhouse.plans import adhoc
from tillhouse.plans.quality import jobs as quality
from tillhouse.plans.reports import jobs
from tillhouse.plans.views import CUSTOMER_SUMMARY
from tillhouse.registry import JOBS, get_equivalent_sql

READ_ONLY_JOBS = [
    name for name in JOBS if hasattr(jobs, name) or hasattr(quality, name)
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plans_avoid_unscalable_operators_and_single_partition_windows(
    spark, awkward, name
):
    plan = plan_of(JOBS[name](spark, awkward))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert not ("Window" in plan and "SinglePartition" in plan)


def test_period_and_status_filters_are_pushed_down_and_columns_pruned(spark, sample):
    [scan] = find_file_scans(jobs.category_revenue(spark, sample), "status")
    assert (
        "EqualTo(status,delivered)" in scan
        and "LessThanOrEqual(order_date,2024-01-31)" in scan
    )
    assert scan.endswith("struct<order_id:bigint,order_date:date,status:string>")


@pytest.mark.parametrize("job", [jobs.running_revenue, jobs.order_value_changes])
def test_global_window_over_orders_uses_one_balanced_shuffle(
    spark, large_sample, written, job
):
    result_df = job(spark, large_sample)
    assert count_shuffles_per_scan(result_df, "shop_orders") == [1] and written == []
    [bytes_per_task] = get_shuffle_bytes_per_task(result_df)
    assert len(bytes_per_task) > 4 and max(bytes_per_task) < 2 * min(bytes_per_task)
    assert_same_table(
        result_df.toArrow(), run_sql(large_sample, get_equivalent_sql(job))
    )


def test_line_details_scan_order_lines_once(spark, sample):
    assert len(find_file_scans(jobs.order_line_details(spark, sample), "quantity")) == 1


def test_priority_queue_accepts_custom_status_labels(spark, small_shop):
    labels = {"priorities": {"pending": "at once"}, "classes": {"pending": "hoped for"}}
    first_order_df = jobs.order_priority_queue(spark, small_shop, **labels).filter(
        "queue_no = 1"
    )
    assert collect_sorted_rows(
        first_order_df, "order_id", "priority", "revenue_class"
    ) == [(3, "at once", "hoped for")]


@pytest.mark.parametrize(
    ("job", "view"),
    [
        (jobs.view_customer_orders, "customer_orders"),
        (jobs.view_customer_kpis, "customer_kpis"),
        (jobs.view_item_details, "item_details"),
    ],
)
def test_view_is_replaced_by_name_and_reads_source_tables(
    spark, sample, awkward, job, view
):
    job(spark, sample)
    view_df = job(spark, awkward)
    assert collect_sorted_rows(
        spark.sql(f"SELECT * FROM {view}")
    ) == collect_sorted_rows(view_df)
    assert all(awkward in file for file in spark.table(view).inputFiles())


def test_order_details_function_pushes_down_order_id_filter(spark, awkward):
    all_lines_df = jobs.order_line_shares(spark, awkward, keep_empty=False)
    details_df = spark.sql("SELECT * FROM order_details(5)")
    assert (
        collect_sorted_rows(details_df)
        == collect_sorted_rows(all_lines_df.filter("order_id = 5"), *details_df.columns)
        != []
    )
    assert [
        "EqualTo(order_id,5)" in scan
        for scan in find_file_scans(details_df, "quantity")
    ] == [True] * 2


@pytest.mark.parametrize(("join", "keep_empty"), [("JOIN", False), ("LEFT JOIN", True)])
def test_lateral_joins_drop_or_keep_orders_without_lines(
    spark, awkward, join, keep_empty
):
    statement = (
        "SELECT o.order_id, o.customer_name, o.order_date, line.* "
        f"FROM customer_orders AS o {join} LATERAL order_details(o.order_id) AS line"
    )
    joined_rows = collect_sorted_rows(adhoc.run_sql(spark, awkward, statement))
    assert joined_rows == collect_sorted_rows(
        jobs.order_line_shares(spark, awkward, keep_empty)
    )


def test_refresh_overwrites_materialized_summary(spark, sample, awkward, target):
    jobs.materialize_customer_summary(spark, sample, target)
    jobs.materialize_customer_summary(spark, awkward, target)
    expected = collect_sorted_rows(
        jobs.view_customer_kpis(spark, awkward), *CUSTOMER_SUMMARY.columns
    )
    assert read_committed_rows(spark, target, CUSTOMER_SUMMARY) == expected


def test_periods_and_price_bands_are_configurable(spark, awkward):
    leap_day = date(2024, 2, 29)
    leap_day_orders_df = jobs.orders_in_period(spark, awkward, Period.day(leap_day))
    assert set(collect_sorted_rows(leap_day_orders_df, "order_date")) == {(leap_day,)}
    price_bands_df = jobs.product_price_bands(spark, awkward, FINE_PRICE_BANDS)
    assert set(
        collect_sorted_rows(price_bands_df.filter("price < 50"), "price_band")
    ) == {("economy",)}


def test_backlog_is_sorted_oldest_first(spark, awkward):
    backlog = jobs.open_order_ages(spark, awkward).collect()
    assert backlog == sorted(
        backlog, key=lambda order: (order.order_date, order.order_id)
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_date_dimension",
        "insert_products",
        "order_line_shares",
        "order_outliers",
        "register_sales",
        "running_revenue",
        "scd2_replay_price_history",
    ],
)
def test_results_do_not_depend_on_session_settings(spark, awkward, configure, name):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    expected = run_sql(awkward, get_equivalent_sql(JOBS[name]))
    with pytest.warns(UserWarning, match="hot join keys are split only if"):
        result_df = JOBS[name](spark, awkward)
    assert_same_table(result_df.toArrow(), expected)
