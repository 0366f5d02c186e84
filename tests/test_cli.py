from datetime import date
from decimal import Decimal

import pytest

from tillhouse.cli import build_parser, main
from tillhouse.functions.dates import Period
from tillhouse.functions.labels import Bands
from tillhouse.registry import JOBS


@pytest.mark.parametrize(
    ("line", "name", "value"),
    [
        (
            "orders_in_period shop --period 2024-02-01..2024-02-29",
            "period",
            Period.month(2024, 2),
        ),
        (
            "build_date_dimension shop --period 2024-02-01",
            "period",
            Period.day(date(2024, 2, 1)),
        ),
        ("register_sales shop --run-date 2025-03-01", "run_date", date(2025, 3, 1)),
        ("customer_spend shop --above 99.50", "above", Decimal("99.50")),
        ("discount_price_list shop --percents 5 25", "percents", [5, 25]),
        ("order_line_shares shop --no-keep-empty", "keep_empty", False),
        (
            "product_price_bands shop --bands low<9<high",
            "bands",
            Bands((9,), ("low", "high")),
        ),
        (
            "order_priority_queue shop --classes a=b,c=d",
            "classes",
            {"a": "b", "c": "d"},
        ),
        (
            "enforce_custom_rules shop --add a:b:c::int>0",
            "add",
            [("a", "b", "c::int>0")],
        ),
        ("cancel_stale_orders shop", "limit_days", 30),
    ],
)
def test_cli_options_match_job_parameters(line, name, value):
    assert getattr(build_parser().parse_args(line.split()), name) == value


def test_help_describes_every_job():
    help_text = "".join(build_parser().format_help().split())
    assert all(
        name + "".join(job.__doc__.split()) in help_text for name, job in JOBS.items()
    )


def test_filters_sorts_and_writes_job_output(spark, sample, target):
    query_args = ["--where", "place > 1", "--order-by", "place:desc", "units"]
    main(
        [
            "top_products_by_units",
            sample,
            "--places",
            "5",
            *query_args,
            "--output",
            target,
        ]
    )
    assert [row.place for row in spark.read.parquet(target).collect()] == [5, 4, 3, 2]


def test_sql_command_resolves_tables_views_and_functions(spark, sample, capsys):
    from_clause = "customer_orders JOIN fact_sales USING (order_id)"
    main(["sql", sample, f"SELECT customer_tier(count(*)) FROM {from_clause}"])
    assert "|vip" in capsys.readouterr().out
