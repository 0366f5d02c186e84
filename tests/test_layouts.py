from datetime import date
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support.plans import get_scan_metrics
from tests.support.tables import read_records, collect_sorted_rows, read_committed_rows
from tillhouse.functions.dates import Period
from tillhouse.model.shop import ORDERS
from tillhouse.model.warehouse import FACT_SALES
from tillhouse.plans.layouts import jobs, orders
from tillhouse.plans.reports.star import read_facts
from tillhouse.sources.database import Database, MissingTableError


def read_column_per_file(database, table, column):
    paths = (urlparse(file).path for file in database.read(table).inputFiles())
    return [pq.ParquetFile(path).read([column])[0].to_pylist() for path in paths]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.layout_clustered, orders.ORDERS_BY_ID),
        (jobs.layout_by_date, orders.ORDERS_BY_DATE),
        (jobs.layout_status_date, orders.ORDERS_BY_STATUS),
        (jobs.layout_covering_customer, orders.build_customer_layout()),
    ],
)
def test_layout_overwrites_target_with_orders_in_sorted_files(
    spark, sample, awkward, target, job, table
):
    job(spark, sample, target)
    job(spark, awkward, target)
    assert read_committed_rows(spark, target, table) == read_committed_rows(
        spark, awkward, ORDERS
    )
    values_per_file = read_column_per_file(
        Database(spark, target), table, table.sort_by[0]
    )
    assert all(values == sorted(values) for values in values_per_file)


def test_order_lookup_scans_only_one_id_range(spark, sample, target, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    jobs.layout_clustered(spark, sample, target)
    target_db = Database(spark, target)
    ids_per_file = sorted(
        read_column_per_file(target_db, orders.ORDERS_BY_ID, "order_id")
    )
    assert len(ids_per_file) == 8 and all(
        prev_ids[-1] < next_ids[0] for prev_ids, next_ids in pairwise(ids_per_file)
    )

    result_df = orders.find_order(target_db, ids_per_file[3][5])
    assert get_scan_metrics(result_df)[1] == len(ids_per_file[3])
    assert collect_sorted_rows(result_df, "order_id") == [(ids_per_file[3][5],)]


def test_period_filter_prunes_month_partitions(spark, sample, target):
    quarter_df = jobs.layout_by_date(spark, sample, target)
    assert get_scan_metrics(quarter_df) == (3, quarter_df.count())


@pytest.mark.parametrize("status", ["pending", "", "other", "a/b=c"])
def test_status_filter_scans_only_matching_partition(spark, awkward, target, status):
    result_df = jobs.layout_status_date(spark, awkward, target, status, since=date.min)
    expected = [row for row in read_records(awkward, ORDERS) if row["status"] == status]
    assert get_scan_metrics(result_df)[0] == 1
    assert result_df.count() == len(expected) > 0


def test_customer_lookup_scans_at_most_one_bucket(spark, awkward, target):
    jobs.layout_covering_customer(spark, awkward, target, buckets=5)
    with pytest.raises(MissingTableError):
        orders.find_orders_by_customer(Database(spark, target), 1, buckets=16)
    all_orders = read_committed_rows(spark, awkward, ORDERS)
    for customer_id in (-4, 0, 1, 2**63 - 1, 12_345):
        result_df = orders.find_orders_by_customer(
            Database(spark, target), customer_id, buckets=5
        )
        assert get_scan_metrics(result_df)[0] <= 1
        assert collect_sorted_rows(result_df) == [
            order for order in all_orders if order[1] == customer_id
        ]


def test_compacted_fact_table_has_one_file_per_month(spark, sample, target):
    jobs.layout_fact_by_month(spark, sample, target)
    assert read_committed_rows(spark, target, FACT_SALES) == read_committed_rows(
        spark, sample, FACT_SALES
    )
    march_df = read_facts(Database(spark, target), Period.month(2024, 3))
    assert get_scan_metrics(march_df) == (1, march_df.count())
