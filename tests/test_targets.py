"""Target guarantees for write jobs: independent copies, schema validation and no key reuse."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.plans import get_scan_metrics
from tests.support.small_shop import TABLES
from tests.support.tables import INPUT_TABLES, read_committed_rows, write_tables
from tillhouse.functions.dates import Period
from tillhouse.model.shop import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.model.table import SchemaMismatch
from tillhouse.model.warehouse import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    PERSISTENT_TABLES,
)
from tillhouse.plans.reports.star import read_facts
from tillhouse.plans.run_log import RUN_LOG
from tillhouse.registry import JOBS
from tillhouse.sources.database import Database

WRITE_JOBS = [
    name for name, job in JOBS.items() if "target" in inspect.signature(job).parameters
]


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("warehouse_incremental_load", PERSISTENT_TABLES),
        ("warehouse_post_corrections", [FACT_SALES]),
        ("load_fact", [FACT_SALES]),
        ("load_dimension_members", [DIM_CUSTOMER, DIM_PRODUCT]),
        ("insert_customers", [CUSTOMERS]),
        ("insert_products", [PRODUCTS]),
        ("register_sales", [ORDERS, ORDER_ITEMS]),
    ],
)
def test_target_retains_rows_when_source_is_overwritten(
    spark, own_shop, target, name, tables
):
    source_rows = {
        table: read_committed_rows(spark, own_shop, table) for table in tables
    }
    JOBS[name](spark, own_shop, target)
    target_rows = {table: read_committed_rows(spark, target, table) for table in tables}
    write_tables(Path(own_shop), {})

    for table in tables:
        assert read_committed_rows(spark, target, table) == target_rows[table]
        assert set(source_rows[table]) <= set(target_rows[table])
    assert not Database(spark, target).exists(CATEGORIES)
    if FACT_SALES in tables:
        april_df = read_facts(Database(spark, target), Period.month(2024, 4))
        files_scanned, rows_scanned = get_scan_metrics(april_df)
        assert files_scanned <= 2 <= rows_scanned == april_df.count()


@pytest.fixture(scope="module")
def lacking_columns(tmp_path_factory):
    """Create a source database with the last column dropped from every input table."""
    source_dir = write_tables(tmp_path_factory.mktemp("lacking"), TABLES)
    for table in INPUT_TABLES:
        path = f"{source_dir}/{table.name}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(table.columns[-1]), path)
    return source_dir


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_missing_source_column_fails_before_write(spark, lacking_columns, target, name):
    with pytest.raises(SchemaMismatch):
        JOBS[name](spark, lacking_columns, target)
    assert not Path(target).exists()


@pytest.mark.parametrize("in_place", [False, True])
@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("load_dimension_members", DIM_PRODUCT),
        ("merge_customer_changes", DIM_CUSTOMER),
        ("merge_deactivate_missing", DIM_CUSTOMER),
        ("scd2_product_prices", DIM_PRODUCT),
    ],
)
def test_new_surrogate_keys_exceed_orphan_fact_keys(
    spark, tmp_path, target, name, table, in_place
):
    orphan_fact = (1, 40, 40, 20240105, 1, 1, 1)
    source = write_tables(tmp_path / "shop", {**TABLES, FACT_SALES: [orphan_fact]})
    old_keys = read_committed_rows(spark, source, table, table.key)
    target = source if in_place else target
    JOBS[name](spark, source, target)
    assert read_committed_rows(spark, target, table, table.key)[
        : len(old_keys) + 1
    ] == [*old_keys, (41,)]


def test_run_log_records_row_counts_for_each_run(spark, small_shop, target):
    for name in (
        "stage_sales",
        "load_dimension_members",
        "load_fact",
        "update_customer_addresses",
    ):
        JOBS[name](spark, small_shop, target)
    assert read_committed_rows(spark, target, RUN_LOG, *RUN_LOG.columns[:-1]) == [
        (1, "stage_sales", 1, "stg_sales", 6, 6),
        (2, "load_dimension_members", 1, "dim_customer", 1, 4),
        (2, "load_dimension_members", 2, "dim_product", 1, 5),
        (3, "load_fact", 1, "fact_sales", 1, 7),
        (3, "load_fact", 2, "unloaded_lines", 1, 1),
        (4, "update_customer_addresses", 1, "shop_customers", 1, 4),
    ]
