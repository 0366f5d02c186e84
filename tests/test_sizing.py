"""Tests that high-cardinality aggregations scale their task count with input size."""

import re
from math import ceil

import pytest

from tests.support.plans import plan_of
from tests.support.tables import read_records, collect_sorted_rows
from tillhouse.model.shop import ORDER_ITEMS
from tillhouse.model.warehouse import FACT_SALES
from tillhouse.registry import JOBS
from tillhouse.sources import sizing


@pytest.mark.parametrize(
    "name, tables",
    [
        ("category_demand_summary", [ORDER_ITEMS]),
        ("category_sales_summary", [ORDER_ITEMS]),
        ("check_fact_sales", [ORDER_ITEMS, FACT_SALES]),
    ],
)
def test_shuffle_partitions_scale_with_row_count(
    spark, awkward, written, monkeypatch, name, tables
):
    row_count = sum(len(read_records(awkward, table)) for table in tables)
    monkeypatch.setattr(sizing, "ROWS_PER_PARTITION", row_count // 20)
    JOBS[name](spark, awkward)
    [plan] = map(plan_of, written)
    partition_counts = set(
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
    )
    assert partition_counts == {str(ceil(row_count / sizing.ROWS_PER_PARTITION))}
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_caller_session_config_is_inherited_and_not_modified(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    original_conf = spark.conf.getAll
    timezone_df = sizing.run_in_small_tasks(
        spark, 1, lambda session: session.sql("SELECT current_timezone() AS zone")
    )
    assert collect_sorted_rows(timezone_df) == [("Asia/Tokyo",)]
    assert timezone_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_sales_are_staged_in_small_tasks(spark, small_shop, written):
    staged_df = JOBS["stage_sales"](spark, small_shop)
    assert (
        sizing.SMALL_TASK_SETTINGS.items()
        <= written[0].sparkSession.conf.getAll.items()
    )
    assert staged_df.sparkSession is spark
