"""Compare job output on the small shop dataset with hand-calculated results.

Expected values come from each job's requirements, so these tests can catch logic errors
that a job and its equivalent SQL share.
"""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.small_shop import APR_1, JAN_5, JAN_10, MAR_31
from tests.support.tables import sort_rows, collect_sorted_rows
from tillhouse.defaults import RUN_DATE
from tillhouse.registry import JOBS

ALL_COLUMNS = ""
NIGHTLY_STEPS = [
    (1, "shop_orders", 1, 8),
    (2, "stg_orders", 7, 7),
    (3, "stg_sales", 6, 6),
    (4, "dim_customer", 1, 4),
    (5, "dim_product", 1, 5),
    (6, "fact_sales", 1, 7),
]

# Map each job name to the columns to compare and the full list of expected rows.
EXPECTED_WAREHOUSE = {
    "warehouse_incremental_load": (
        ALL_COLUMNS,
        [(10, 2, 20240105, 2, RUN_DATE, 2, RUN_DATE, 1, 400)],
    ),
    "warehouse_load_restart": (
        ALL_COLUMNS,
        [
            ("stg_sales", 0, 6, 1200),
            ("dim_customer", 3, 4, None),
            ("dim_product", 4, 5, None),
            ("fact_sales", 6, 7, 1550),
        ],
    ),
    "warehouse_retry_unloaded": (
        ALL_COLUMNS,
        [(95, 8, 2, 3, 20250102, 2, 100, "loaded", 11)],
    ),
    "warehouse_post_corrections": (
        "order_id product_id quantity amount posted sale_key",
        [(1, 3, 2, 0, True, 10), (4, 6, -2, -400, True, 12), (6, 1, -1, -50, True, 11)],
    ),
    "nightly_run_log": (
        "run_no step_no table_name affected_rows stored_rows",
        [(1, *step) for step in NIGHTLY_STEPS]
        + [
            (2, step, name, 6 * (step == 3), row_count)
            for step, name, _, row_count in NIGHTLY_STEPS
        ],
    ),
    "load_dimension_members": (
        ALL_COLUMNS,
        [
            ("customer", 2, 4, "Bo", "Serra", "MG", None, None, RUN_DATE, None, True),
            ("product", 2, 5, "Axe", None, None, "Tools", 500, RUN_DATE, None, True),
        ],
    ),
    "assign_surrogate_keys": (
        ALL_COLUMNS,
        list(zip([*range(10, 91, 10), 95, 99], range(10, 21))),
    ),
    "load_orders_for_date": (
        ALL_COLUMNS,
        [(1, JAN_5, 2, 2, 300), (2, JAN_10, 1, 3, 350), (3, JAN_5, 0, 3, 350)],
    ),
    "scd2_new_customer_versions": (
        "customer_key customer_id city valid_to is_active action",
        [
            (1, 1, "Porto", MAR_31, False, "unchanged"),
            (2, 1, "Lago", date(2025, 1, 14), False, "closed"),
            (3, 2, "Serra", date(2024, 12, 31), False, "unchanged"),
            (4, 1, "Mar", None, True, "opened"),
            (5, 5, None, None, True, "opened"),
        ],
    ),
    "scd2_product_prices": (
        "product_key price is_active",
        [(1, 90, 0), (2, 100, 0), (3, 50, 1), (4, 200, 0), (5, 120, 1), (6, None, 1)],
    ),
    "outdated_product_prices": ("product_key", [(2,), (4,)]),
}

EXPECTED_QUALITY = {
    "check_primary_keys": (
        ALL_COLUMNS,
        [
            ("shop_customers", 1, 1, 1, True),
            ("shop_products", 7, 2, 2, False),
            ("shop_orders", None, 4, 1, False),
        ],
    ),
    "check_unique_email": (ALL_COLUMNS, [(2, None, 2, 2), (3, None, 2, 2)]),
    "check_required_columns": (
        ALL_COLUMNS,
        [
            (2, "stock", "shop_products", True, "0", False),
            (3, "stock", "shop_products", False, None, True),
            (4, "order_id", "shop_orders", False, None, True),
        ],
    ),
    "check_value_rules": (
        ALL_COLUMNS,
        [
            ("customer_changes", 2, "state_code", "zz"),
            ("shop_customers", 3, "state_code", "sp"),
            ("shop_order_items", 99, "quantity", "0"),
            ("shop_orders", 7, "total", "-50.00"),
            ("shop_products", 3, "stock", "-1"),
        ],
    ),
    "check_order_totals": (
        "order_id difference finding",
        [(order, 0, "agrees") for order in (1, 5, 6, 8)]
        + [(3, 50, "differs"), (4, 400, "differs")]
        + [(2, None, "no_total"), (7, None, "no_lines"), (77, None, "no_order")],
    ),
    "check_fact_sales": (
        "order_id product_id finding differences",
        [
            (1, 3, "differs", "quantity"),
            (2, 2, "not_loaded", None),
            (4, 6, "extra_facts", "rows,quantity,amount"),
            (6, 1, "not_in_shop", None),
            (8, 3, "not_loaded", None),
        ],
    ),
    "enforce_custom_rules": (
        "rule_name stored_violations outcome rejected_requests first_request_id",
        [
            ("valid_state", 1, "refused", 0, None),
            ("named_customer", 0, "enforced", 1, 6),
            ("stock_floor", 1, "refused", 0, None),
            ("named_product", 0, "dropped", 0, None),
            ("total_floor", 1, "refused", 0, None),
            ("quantity_limit", 0, "enforced", 1, 5),
        ],
    ),
}

EXPECTED_CUSTOMERS = {
    "view_state_revenue": (
        ALL_COLUMNS,
        [("MG", 1, 100), ("SP", 2, 1300), ("sp", 1, 0)],
    ),
    "marketing_customer_list": (
        "customer_id email_kind",
        [(1, "main_provider"), (2, "missing")],
    ),
    "customers_by_email_pattern": (ALL_COLUMNS, [(1, "Ada", "ada@mail.example")]),
    "customers_without_email": ("customer_id", [(2,), (3,)]),
    "customers_without_orders": (ALL_COLUMNS, [(3, "Ada", None, date(2023, 6, 1))]),
    "customer_tiers": (
        "customer_id order_count total_spend tier",
        [
            (1, 4, 1500, "vip"),
            (2, 2, 100, "regular"),
            (3, 0, None, "new"),
            (4, 1, 50, "regular"),
        ],
    ),
    "customers_above_mean_ticket": (ALL_COLUMNS, [(1, "Ada", 2, 650)]),
    "revenue_at_risk": (
        ALL_COLUMNS,
        [(1, "Ada", 1300, 200, Decimal("86.7")), (2, "Bo", 100, 0, 100)],
    ),
    "latest_order_per_customer": ("customer_id order_id", [(1, 7), (2, 8), (4, 6)]),
    "first_order_per_customer": (
        "customer_id order_id total",
        [(1, 1, 300), (2, 2, None)],
    ),
    "cohort_revenue": (
        ALL_COLUMNS,
        [
            ("2024-01", "2024-01", 3, 320),
            ("2024-01", "2024-03", 1, 250),
            ("2024-01", "2024-04", 1, 950),
            ("2024-01", "2025-01", 1, 100),
        ],
    ),
}

EXPECTED_CATALOGUE = {
    "stock_valuation": (
        "product_id stock_value stock_level availability",
        [
            (1, 500, "low", "available"),
            (2, 0, "critical", "out_of_stock"),
            (3, -50, "critical", "available"),
            (4, 3000, "normal", "available"),
            (5, 10_000, "normal", "available"),
            (6, 800, "critical", "available"),
        ],
    ),
    "products_running_low": ("product_id", [(2,), (4,), (6,)]),
    "catalogue_summary": (ALL_COLUMNS, [(6, 50, 200, 500, 78, 14_250)]),
    "product_shelf_labels": (
        "product_id price_band",
        [(key, "basic") for key in (1, 3, 4)]
        + [(key, "intermediate") for key in (2, 5, 6)],
    ),
    "products_above_mean_price": (ALL_COLUMNS, [(2, "Axe", 500, 300)]),
    "products_never_sold": (ALL_COLUMNS, [(4, "Saw")]),
    "category_revenue": (ALL_COLUMNS, [(1, "Tools", 600), (2, "Toys", 120)]),
    "categories_above_revenue": (ALL_COLUMNS, [(1, "Tools", 1000)]),
    "category_sales_summary": (
        ALL_COLUMNS,
        [(1, "Tools", 3, 5, 1000, 200), (2, "Toys", 3, 5, 220, 40)],
    ),
    "category_demand_summary": (
        ALL_COLUMNS,
        [(1, "Tools", 3, 5, 1000, 200), (2, "Toys", 4, 10, 420, 40)],
    ),
    "top_product_in_month": (ALL_COLUMNS, [(3, "Kite", 200)]),
    "product_rank_in_category": (
        "product_id revenue revenue_rank",
        [(1, 250, 3), (2, 400, 1), (3, 420, 1), (6, 400, 1)],
    ),
    "best_worst_products": (
        "product_id standing",
        [(1, "worst"), (2, "best"), (3, "best"), (6, "best")],
    ),
}

EXPECTED_ORDERS = {
    "order_lines_in_period": (
        ALL_COLUMNS,
        [(4, "Ada", APR_1, "delivered", 1000, 2)] * 2,
    ),
    "open_orders_to_chase": (ALL_COLUMNS, [(3, "pending", 250, MAR_31)]),
    "customer_order_listing": (
        "customer_id order_id",
        [(1, 1), (1, 3), (1, 4), (1, 7), (2, 2), (2, 8), (3, None), (4, 6)],
    ),
    "order_ledger": (
        "order_id customer_name",
        list(enumerate(["Ada", "Bo", "Ada", "Ada", None, "Cy", "Ada", "Bo"], 1)),
    ),
    "order_ticket_bands": (
        "order_id ticket_band total_5_off",
        [
            (1, "medium", 285),
            (2, "premium", None),
            (4, "high", 950),
            (5, "low", 19),
            (8, "medium", 95),
        ],
    ),
    "order_priority_queue": (
        "queue_no order_id",
        list(enumerate([4, 1, 8, 6, 5, 2, 7, 3], 1)),
    ),
    "customer_order_sequence": (
        "order_id order_no recency_no stage_no",
        [(1, 1, 4, 1), (3, 2, 3, 1), (4, 3, 2, 2), (7, 4, 1, 3)]
        + [(2, 1, 2, 1), (8, 2, 1, 2), (6, 1, 1, 1)],
    ),
    "order_line_totals": (
        "order_id units line_value",
        [
            (1, 4, 300),
            (2, 1, 400),
            (3, 5, 200),
            (4, 3, 600),
            (5, 1, 20),
            (6, 1, 50),
            (8, 2, 100),
        ],
    ),
    "order_and_customer_totals": (
        "order_id customer_orders customer_spend distinct_products",
        [(1, 4, 1500, 2), (3, 4, 1500, 1), (4, 4, 1500, 2)]
        + [(2, 2, 100, 1), (8, 2, 100, 1), (6, 1, 50, 1)],
    ),
    "order_line_details": (
        "item_id subtotal",
        [
            (10, 100),
            (20, 100),
            (30, 100),
            (40, 400),
            (50, 200),
            (60, 400),
            (90, 50),
            (95, 100),
        ],
    ),
    "order_product_names": (
        ALL_COLUMNS,
        [(1, 3, "Saw, Saw, Kite"), (2, 1, "Axe"), (4, 2, "Nail, Lost"), (6, 1, "Saw")]
        + [(order, 1, "Kite") for order in (3, 5, 8)],
    ),
}

EXPECTED_REVENUE = {
    "monthly_revenue": (
        ALL_COLUMNS,
        [(2024, 1, 3, 320), (2024, 4, 1, 1000), (2025, 1, 1, 100)],
    ),
    "monthly_cumulative_revenue": (ALL_COLUMNS, [(1, 320, 320), (4, 1000, 1320)]),
    "monthly_status_pivot": (
        ALL_COLUMNS,
        [
            (2024, 1, 3, 320, 50, 0),
            (2024, 3, 0, 0, 0, 1),
            (2024, 4, 1, 1000, 0, 0),
            (2025, 1, 1, 100, 0, 0),
        ],
    ),
    "running_revenue": (
        "order_id cumulative_revenue moving_mean",
        [
            (1, 300, 300),
            (2, 300, 300),
            (5, 320, 160),
            (4, 1320, 510),
            (8, 1420, 1120 / 3),
        ],
    ),
    "order_value_changes": (
        "order_id previous_total next_total total_change",
        [
            (1, None, None, None),
            (2, 300, 20, None),
            (5, None, 1000, None),
            (4, 20, 100, 980),
            (8, 1000, None, -900),
        ],
    ),
    "star_category_revenue": (
        ALL_COLUMNS,
        [(None, 100, None, 1), ("Tools", 250, 3, 3)],
    ),
    "weekday_revenue": (
        ALL_COLUMNS,
        [
            (2024, 1, "Friday", 300, 2),
            (2024, 1, "Wednesday", 50, 1),
            (2024, 2, "Monday", 800, 4),
        ],
    ),
    "top_category_by_state": (ALL_COLUMNS, [("SP", "Tools", 800)]),
    "customer_city_at_purchase": (
        "order_id city",
        [(1, "Porto"), (2, None), (4, "Lago"), (5, None), (8, None)],
    ),
}

EXPECTED = {
    **EXPECTED_WAREHOUSE,
    **EXPECTED_QUALITY,
    **EXPECTED_CUSTOMERS,
    **EXPECTED_CATALOGUE,
    **EXPECTED_ORDERS,
    **EXPECTED_REVENUE,
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_rows(spark, small_shop, name):
    columns, expected_rows = EXPECTED[name]
    assert collect_sorted_rows(
        JOBS[name](spark, small_shop), *columns.split()
    ) == sort_rows(expected_rows)


def test_column_profile_counts_nulls_and_trailing_spaces(spark, small_shop):
    email_profile_df = JOBS["profile_columns"](spark, small_shop).filter(
        "column_name = 'email'"
    )
    assert collect_sorted_rows(email_profile_df) == [
        ("shop_customers", "email", 3, "string", 100, True, None, 4, 2, 17)
    ]


def test_forecast_treats_months_without_sales_as_zero(spark, small_shop):
    # Tools revenue is 600 in month 1 and 400 in month 4. The sum of (month - 6.5)^2 is 143.
    slope = (-5.5 * 600 - 2.5 * 400) / 143
    tools_row, _ = collect_sorted_rows(
        JOBS["category_revenue_forecast"](spark, small_shop)
    )
    assert tools_row == (
        1,
        1000,
        pytest.approx(slope),
        pytest.approx(1000 / 12 + 6.5 * slope),
    )


def test_dashboard_counts_distinct_customers_per_subtotal(spark, small_shop):
    job_params = {"classes": {"pending": "open"}, "default_class": "rest"}
    dashboard_df = JOBS["build_revenue_dashboard"](spark, small_shop, **job_params)
    assert collect_sorted_rows(
        dashboard_df.filter("subtotal_level >= 5").drop("activity_month")
    ) == [
        (5, None, None, 1, 1, 20),
        (5, "MG", None, 2, 1, 100),
        (5, "SP", None, 5, 2, 1550),
        (6, None, "open", 1, 1, 250),
        (6, None, "rest", 7, 4, 1420),
        (7, None, None, 8, 4, 1670),
    ]
